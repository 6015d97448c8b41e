"""Built-in column expressions for the weather domain.

Everything here is a plain ``pyspark.sql.Column`` built from JVM functions,
so it stays inside whole-stage code generation; no Python UDFs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose raw integer value is in tenths of a unit (deg C or mm).
TENTHS_ELEMENTS = ("TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "SNWD")

# Temperature elements, all in tenths of deg C.
TEMPERATURE_ELEMENTS = ("TMAX", "TMIN", "TAVG")

# Plausible temperature range in deg C; readings strictly outside are outliers.
TEMPERATURE_RANGE = (-90.0, 60.0)

# Event class names, indexed by class id (0 Normal, 1 Drought, 2 Flood, 3 Heatwave, 4 Cold).
EVENT_NAMES = ("Normal", "Drought", "Flood", "Heatwave", "Cold")


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude/longitude box."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# The African study area: latitude [-35, 37], longitude [-18, 52], inclusive.
AFRICA_BOX = BoundingBox(-35.0, 37.0, -18.0, 52.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ymd_date(text: Column | str) -> Column:
    """Parse ``yyyyMMdd`` text; NULL unless it is eight digits forming a real date."""
    text = _col(text)
    # A cast of ISO text costs a fraction of what a format pattern does.
    iso = F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"), F.substring(text, 7, 2))
    return F.when(text.rlike(r"^[0-9]{8}\z"), iso.try_cast("date"))


def converted_value(element: Column | str, value: Column | str,
                    tenths: tuple[str, ...] = TENTHS_ELEMENTS) -> Column:
    """``value / 10`` for elements reported in tenths, else the value as a double."""
    element, value = _col(element), _col(value)
    return F.when(element.isin(*tenths), value / F.lit(10.0)).otherwise(value.cast("double"))


def quality_passed(qflag: Column | str) -> Column:
    """True when the quality flag is NULL or empty; never NULL."""
    qflag = _col(qflag)
    return qflag.isNull() | (qflag == F.lit(""))


def country_code(station_id: Column | str) -> Column:
    """The first two characters of a station id, case kept."""
    return F.substring(_col(station_id), 1, 2)


def region_of(latitude: Column | str, longitude: Column | str) -> Column:
    """African sub-region by the first matching rule; NULL when a coordinate is NULL."""
    lat, lon = _col(latitude), _col(longitude)
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit(None).cast("string"))
        .when(lat > 23, F.lit("North_Africa"))
        .when(lat < -10, F.lit("Southern_Africa"))
        .when(lon < 10, F.lit("West_Africa"))
        .when(lon > 30, F.lit("East_Africa"))
        .otherwise(F.lit("Central_Africa"))
    )


def in_box(latitude: Column | str, longitude: Column | str, box: BoundingBox = AFRICA_BOX) -> Column:
    """Inclusive box membership; false when a coordinate is NULL."""
    lat, lon = _col(latitude), _col(longitude)
    inside = lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)
    return F.coalesce(inside, F.lit(False))


def season_of(month: Column | str) -> Column:
    """Dec-Feb 1, Mar-May 2, Jun-Aug 3, Sep-Nov 4, whatever the hemisphere."""
    m = _col(month)
    return (
        F.when(m.isNull(), F.lit(None).cast("int"))
        .when(m.isin(12, 1, 2), F.lit(1))
        .when(m.isin(3, 4, 5), F.lit(2))
        .when(m.isin(6, 7, 8), F.lit(3))
        .otherwise(F.lit(4))
    )


def class_name(class_id: Column | str, names: tuple[str, ...] = EVENT_NAMES) -> Column:
    """Event name of a class id; ids past the name list become ``Class_{id}``."""
    c = _col(class_id)
    known = F.array(*[F.lit(n) for n in names])
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when((c >= 0) & (c < len(names)), F.element_at(known, (c + 1).cast("int")))
        .otherwise(F.concat(F.lit("Class_"), c.cast("string")))
    )
