"""Standard geohashes as built-in expressions, by way of integer grid coordinates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, floor, least, lit, shiftright, substring

# The geohash base-32 alphabet.
_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# A character interleaves three bits of one axis with two of the other. Reading binary digits
# in base 4 spaces them out, so this lists the characters by ``4 * three_bits + two_bits``.
_CHAR_LOOKUP = "".join(
    _ALPHABET[int(f"{major:b}", 4) + 2 * int(f"{minor:b}", 4)]
    for major in range(8)
    for minor in range(4)
)


@dataclass(frozen=True)
class GeohashGrid:
    """The cells of one geohash precision, numbered from the south-west corner of the map."""

    precision: int = 7

    def __post_init__(self) -> None:
        if not 1 <= self.precision <= 12:
            raise ValueError(
                f"geohash precision must be from 1 to 12, not {self.precision}"
            )

    @property
    def x_bits(self) -> int:
        return (5 * self.precision + 1) // 2

    @property
    def y_bits(self) -> int:
        return 5 * self.precision // 2

    def x(self, longitude: Column) -> Column:
        """The column of the cell. A border belongs to the eastern cell."""
        return _cell_index(longitude, 360, self.x_bits)

    def y(self, latitude: Column) -> Column:
        """The row of the cell. A border belongs to the northern cell."""
        return _cell_index(latitude, 180, self.y_bits)

    def geohash(self, x: Column, y: Column) -> Column:
        """The name of the cell in column ``x`` and row ``y``."""
        characters = []
        for length in range(1, self.precision + 1):
            coarse = GeohashGrid(length)
            east = shiftright(x, self.x_bits - coarse.x_bits)
            north = shiftright(y, self.y_bits - coarse.y_bits)
            major, minor = (east, north) if length % 2 else (north, east)
            code = (major.bitwiseAND(7) * 4 + minor.bitwiseAND(3)).cast("int")
            characters.append(substring(lit(_CHAR_LOOKUP), code + 1, 1))
        return concat(*characters)


def _cell_index(degrees: Column, span: int, bits: int) -> Column:
    # Dividing before moving the origin keeps a position a hair west of a border in its cell.
    cells = 2**bits
    return least(floor(degrees / (span / cells)) + cells // 2, lit(cells - 1))
