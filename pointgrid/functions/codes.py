"""Fixed vocabularies of the lidar products: class codes, layers, units, record sizes."""

from __future__ import annotations

# ASPRS classification codes that are noise: 7 low noise, 18 high noise.
NOISE_CLASSES = (7, 18)

# Ground classes used by each terrain model: the product DTM grids class 2 only,
# the metrics terrain also treats water (9) as ground.
PRODUCT_GROUND_CLASSES = (2,)
METRICS_GROUND_CLASSES = (2, 9)

# Elevation layer name -> ASPRS class it is built from (None = every non-noise class).
LAYER_CLASSES = {
    "dsm": None,
    "pnc": 1,
    "dtm": 2,
    "lvm": 3,
    "mvm": 4,
    "hvm": 5,
    "bm": 6,
    "wm": 9,
    "bdm": 17,
    "igm": 20,
    "sm": 21,
    "tem": 22,
}

# The ten class layers other than dsm and dtm, in class-code order.
CLASS_LAYERS = ("pnc", "lvm", "mvm", "hvm", "bm", "wm", "bdm", "igm", "sm", "tem")

# All twelve layers in the column order of the per-cell layer table.
ALL_LAYERS = ("dsm", "dtm") + CLASS_LAYERS

# The eleven presence masks (every layer but dsm), keyed by class code, in code order.
MASK_LAYERS = {
    1: "pnc", 2: "dtm", 3: "lvm", 4: "mvm", 5: "hvm", 6: "bm",
    9: "wm", 17: "bdm", 20: "igm", 21: "sm", 22: "tem",
}

# Vegetation and building layers that compete for the tallest class, by code.
TALL_LAYERS = {3: "lvm", 4: "mvm", 5: "hvm", 6: "bm"}

# Classes that get their own band in the class map, after the combined band.
BAND_CLASSES = (1, 2, 3, 4, 5, 6)

# Land-cover code of buildings.
BUILDING = 6

# Elevation unit -> factor to metres. 'ft' is the international foot, 'us_ft' the US survey foot.
UNIT_FACTORS = {
    "m": 1.0,
    "ft": 0.3048,
    "us_ft": 1200.0 / 3937.0,
    "km": 1000.0,
}

# LAS point data record length in bytes by point format.
POINT_RECORD_BYTES = {0: 20, 1: 28, 2: 26, 3: 34, 6: 30, 7: 36, 8: 38}

# Size of a LAS 1.4 public header block; a smaller file cannot hold its points.
LAS_HEADER_BYTES = 375

# Compressed files are assumed to shrink records about tenfold.
LAZ_COMPRESSION = 10

# Ground tolerance of the land-cover rule: |dsm - dtm| <= this counts as bare ground.
GROUND_TOLERANCE = 0.5

# Heights are stored at millimetre steps or coarser, so a difference within this slack of
# the tolerance is the tolerance itself, blurred by the floating-point sums of the
# inverse-distance mean; it counts as ground, as an exact 0.5 does.
GROUND_TOLERANCE_SLACK = 1e-9

# Canopy cover threshold in metres.
CANOPY_COVER_HEIGHT = 2.0

# The twelve per-cell height statistics, in output order.
METRIC_NAMES = (
    "zmax", "zmean", "zsd", "zskew", "zkurtosis", "zmin",
    "zq10", "zq25", "zq50", "zq75", "zq90", "zq95",
)
QUANTILE_METRICS = {"zq10": 0.10, "zq25": 0.25, "zq50": 0.50, "zq75": 0.75, "zq90": 0.90, "zq95": 0.95}

# Output products of the elevation job.
RASTER_PRODUCTS = ("dsm", "dtm_interpolated", "chm")
ALL_PRODUCTS = RASTER_PRODUCTS + ("classification_maps",)


def unit_factor(unit: str) -> float:
    """Factor that converts heights in `unit` to metres; unknown units are an error."""
    try:
        return UNIT_FACTORS[unit]
    except KeyError:
        raise ValueError(f"unknown elevation unit {unit!r}; expected one of {sorted(UNIT_FACTORS)}") from None


def layer_class(layer: str):
    """Class code a layer is built from (None for dsm); unknown layers are an error."""
    if layer not in LAYER_CLASSES:
        raise ValueError(f"unknown layer {layer!r}; expected one of {list(LAYER_CLASSES)}")
    return LAYER_CLASSES[layer]
