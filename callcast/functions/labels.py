"""Code and display labels of districts and priorities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map colours of the dashboard, one per district label (the first seven colours of
# the Plotly qualitative palette); the aggregated series reuses the first colour.
DISTRICT_COLORS: dict[str, str] = {
    "District 1": "#636EFA",
    "District 2": "#EF553B",
    "District 3": "#00CC96",
    "District 4": "#AB63FA",
    "District 5": "#FFA15A",
    "District 6": "#19D3F3",
    "District 7": "#FF6692",
    "Aggregated Districts": "#636EFA",
}

AGGREGATED_LABEL = "Aggregated Districts"
HIGH_PRIORITIES: tuple[int, ...] = (4, 5)


def district_code(council_district: Column) -> Column:
    """``D`` followed by the integer part of the district number (4.5 gives ``D4``)."""
    return F.concat(F.lit("D"), council_district.cast("int").cast("string"))


def priority_code(priority: Column) -> Column:
    """``P`` followed by the priority text unchanged (``P2A``, ``P3.0``)."""
    return F.concat(F.lit("P"), priority)


def district_display(code: Column) -> Column:
    """``District `` followed by the last character of the code (``D3`` gives ``District 3``)."""
    return F.concat(F.lit("District "), F.right(code, F.lit(1)))


def priority_display(code: Column) -> Column:
    """The last character of the priority code as an integer; null when it is not a digit."""
    return F.right(code, F.lit(1)).try_cast("int")


def shape_district(prop: Column) -> Column:
    """Display label of a boundary property: ``District `` plus its second character."""
    return F.when(prop.isNotNull(), F.concat(F.lit("District "), F.substring(prop, 2, 1)))


def district_color(label: Column, colors: dict[str, str] | None = None) -> Column:
    """Map colour of a district label; labels without a colour give null."""
    colors = DISTRICT_COLORS if colors is None else colors
    mapping = F.create_map(*[F.lit(x) for kv in colors.items() for x in kv])
    return F.try_element_at(mapping, label)


def priority_name(priority: Column) -> Column:
    """``Priority n`` for the area chart."""
    return F.concat(F.lit("Priority "), priority.cast("string"))
