"""Web Mercator grid cells for clustering and heat maps.

With ``w = 256 * 2**zoom`` pixels around the world and latitude clamped to
the Mercator limit, a point falls in cell
``x = floor((lon + 180) / 360 * w / cell_px)`` and
``y = floor((1 - ln(tan(pi/4 + radians(lat)/2)) / pi) / 2 * w / cell_px)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydroframe.schemas import MERCATOR_MAX_LAT


def _world_px(zoom: int) -> float:
    return 256.0 * (2 ** zoom)


def mercator_cell_x(lon: Column | str, zoom: int, cell_px: int) -> Column:
    """Grid column of a longitude at ``zoom`` for cells of ``cell_px`` pixels."""
    c = F.col(lon) if isinstance(lon, str) else lon
    return F.floor((c + 180.0) / 360.0 * _world_px(zoom) / cell_px).cast("bigint")


def mercator_cell_y(lat: Column | str, zoom: int, cell_px: int) -> Column:
    """Grid row of a latitude (clamped to the Mercator limit) at ``zoom`` for ``cell_px`` cells."""
    c = F.col(lat) if isinstance(lat, str) else lat
    clamped = F.least(F.greatest(c, F.lit(-MERCATOR_MAX_LAT)), F.lit(MERCATOR_MAX_LAT))
    merc = F.log(F.tan(F.lit(math.pi / 4) + F.radians(clamped) / 2.0))
    return F.floor((1.0 - merc / math.pi) / 2.0 * _world_px(zoom) / cell_px).cast("bigint")
