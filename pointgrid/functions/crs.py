"""Coordinate reference systems as Column expressions.

Supported systems, all on the WGS 84 ellipsoid with no datum shift:

* EPSG 4326, longitude/latitude in degrees (x = longitude, y = latitude);
* EPSG 3857, spherical Web Mercator;
* EPSG 32601-32660 and 32701-32760, UTM north and south zones.

Transverse Mercator uses the Krüger series to fourth order in the third flattening n
(Karney 2011), which is accurate to well below a millimetre inside a zone. Everything is
built from Spark's built-in functions. The series take each intermediate value many times; they
are bound to names (`_let`), as the expression would otherwise grow with every use of every value.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

GEOGRAPHIC = 4326
WEB_MERCATOR = 3857

# The EPSG code of a WKT2 CRS is the last ID["EPSG",n] in its text (nested IDs come first).
WKT_EPSG_PATTERN = r'(?s).*ID\["EPSG",\s*(\d+)\s*\]'

_N = WGS84_F / (2.0 - WGS84_F)
_A = WGS84_A / (1.0 + _N) * (1.0 + _N ** 2 / 4.0 + _N ** 4 / 64.0)
# Krüger series coefficients (forward alpha, inverse beta, conformal-to-geodetic delta).
_ALPHA = (
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140,
    49561 * _N ** 4 / 161280,
)
_BETA = (
    _N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96 - _N ** 4 / 360,
    _N ** 2 / 48 + _N ** 3 / 15 - 437 * _N ** 4 / 1440,
    17 * _N ** 3 / 480 - 37 * _N ** 4 / 840,
    4397 * _N ** 4 / 161280,
)
_DELTA = (
    2 * _N - 2 * _N ** 2 / 3 - 2 * _N ** 3 + 116 * _N ** 4 / 45,
    7 * _N ** 2 / 3 - 8 * _N ** 3 / 5 - 227 * _N ** 4 / 45,
    56 * _N ** 3 / 15 - 136 * _N ** 4 / 35,
    4279 * _N ** 4 / 630,
)
_E2N = 2.0 * math.sqrt(_N) / (1.0 + _N)  # first eccentricity e


def epsg_from_wkt(wkt) -> Column:
    """EPSG code of a WKT text as an int, null when it carries none."""
    w = F.col(wkt) if isinstance(wkt, str) else wkt
    code = F.regexp_extract(w, WKT_EPSG_PATTERN, 1)
    return F.when(code != "", code.cast("int"))


def resolve_epsg(epsg, wkt) -> Column:
    """The listing's code, else the code inside the WKT, else null."""
    e = F.col(epsg) if isinstance(epsg, str) else epsg
    return F.coalesce(e.cast("int"), epsg_from_wkt(wkt))


def is_utm(code: Column) -> Column:
    return code.between(32601, 32660) | code.between(32701, 32760)


def _utm_zone_parameters(code: Column):
    zone = (code % 100).cast("double")
    lon0 = F.radians(zone * 6.0 - 183.0)
    north0 = F.when(code >= 32701, F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))
    return lon0, north0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` takes it."""
    return F.transform(F.array(value), use)[0]


def _utm_to_geographic(x: Column, y: Column, code: Column) -> Column:
    """struct<lon, lat> in radians."""
    lon0, north0 = _utm_zone_parameters(code)
    xi = (y - north0) / F.lit(UTM_K0 * _A)
    eta = (x - F.lit(UTM_FALSE_EASTING)) / F.lit(UTM_K0 * _A)

    def unbent(p: Column) -> Column:
        xi, eta = p["xi"], p["eta"]
        xi_p, eta_p = xi, eta
        for j, b in enumerate(_BETA, start=1):
            xi_p = xi_p - F.lit(b) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
            eta_p = eta_p - F.lit(b) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        return F.struct(xi_p.alias("xi"), eta_p.alias("eta"))

    def latitude(chi: Column) -> Column:
        lat = chi
        for j, d in enumerate(_DELTA, start=1):
            lat = lat + F.lit(d) * F.sin(F.lit(2.0 * j) * chi)
        return lat

    return _let(_let(F.struct(xi.alias("xi"), eta.alias("eta")), unbent), lambda p: F.struct(
        (lon0 + F.atan2(F.sinh(p["eta"]), F.cos(p["xi"]))).alias("lon"),
        _let(F.asin(F.sin(p["xi"]) / F.cosh(p["eta"])), latitude).alias("lat")))


def _geographic_to_utm(lon: Column, lat: Column, code: Column) -> Column:
    """struct<x, y> of a position in radians."""
    lon0, north0 = _utm_zone_parameters(code)
    dl = lon - lon0

    def bent(p: Column) -> Column:
        xi_p, eta_p = p["xi"], p["eta"]
        e, n = eta_p, xi_p
        for j, a in enumerate(_ALPHA, start=1):
            e = e + F.lit(a) * F.cos(F.lit(2.0 * j) * xi_p) * F.sinh(F.lit(2.0 * j) * eta_p)
            n = n + F.lit(a) * F.sin(F.lit(2.0 * j) * xi_p) * F.cosh(F.lit(2.0 * j) * eta_p)
        return F.struct((F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * _A) * e).alias("x"),
                        (north0 + F.lit(UTM_K0 * _A) * n).alias("y"))

    t = F.sinh(F.atanh(F.sin(lat)) - F.lit(_E2N) * F.atanh(F.lit(_E2N) * F.sin(lat)))
    return _let(_let(t, lambda t: F.struct(F.atan(t / F.cos(dl)).alias("xi"),
                                           F.atanh(F.sin(dl) / F.sqrt(F.lit(1.0) + t * t)).alias("eta"))), bent)


def supported(code: Column) -> Column:
    """Whether a CRS code is one this module can transform."""
    return code.isin(GEOGRAPHIC, WEB_MERCATOR) | is_utm(code)


def transform(x, y, source, target: int) -> Column:
    """struct<x, y> of (x, y) moved from the per-row CRS `source` to EPSG `target`.

    Rows already in the target CRS pass through unchanged; rows in an unsupported CRS give null.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    src = F.col(source) if isinstance(source, str) else source
    tgt = int(target)
    if not (tgt in (GEOGRAPHIC, WEB_MERCATOR) or 32601 <= tgt <= 32660 or 32701 <= tgt <= 32760):
        raise ValueError(f"unsupported target CRS EPSG:{tgt}")

    def position(lon: Column, lat: Column) -> Column:
        return F.struct(lon.alias("lon"), lat.alias("lat"))

    # Source -> geographic radians.
    geographic = (F.when(src == GEOGRAPHIC, position(F.radians(x), F.radians(y)))
                  .when(src == WEB_MERCATOR, position(x / F.lit(WGS84_A), F.lit(2.0) * F.atan(F.exp(y / F.lit(WGS84_A))) - F.lit(math.pi / 2)))
                  .when(is_utm(src), _utm_to_geographic(x, y, src)))

    # Geographic radians -> target.
    def moved(p: Column) -> Column:
        lon, lat = p["lon"], p["lat"]
        if tgt == GEOGRAPHIC:
            return F.struct(F.degrees(lon).alias("x"), F.degrees(lat).alias("y"))
        if tgt == WEB_MERCATOR:
            return F.struct((F.lit(WGS84_A) * lon).alias("x"),
                            (F.lit(WGS84_A) * F.log(F.tan(F.lit(math.pi / 4) + lat / F.lit(2.0)))).alias("y"))
        return _geographic_to_utm(lon, lat, F.lit(tgt))

    same = src == F.lit(tgt)
    return (F.when(same, F.struct(x.alias("x"), y.alias("y")))
            .when(supported(src), _let(geographic, moved)))
