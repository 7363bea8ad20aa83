"""Schema registry wire format: magic byte 0, a 4-byte big-endian schema id, one Avro record."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName

MAGIC = b"\x00"
HEADER_BYTES = 5


def frame_schema_id(payload: ColumnOrName) -> Column:
    """Extract the schema id from a payload, or return null if it has no valid header."""
    has_header = (F.length(payload) >= HEADER_BYTES) & (
        F.substring(payload, 1, 1) == F.lit(MAGIC)
    )
    return F.when(
        has_header, F.conv(F.hex(F.substring(payload, 2, 4)), 16, 10).cast("bigint")
    )


def frame_body(payload: ColumnOrName) -> Column:
    """Return the payload bytes after the header."""
    return F.substr(payload, F.lit(HEADER_BYTES + 1))


def encode_frame(schema_id: int, record: ColumnOrName) -> Column:
    """Prepend the wire format header to an encoded record."""
    return F.concat(F.lit(MAGIC + schema_id.to_bytes(4, "big")), record)
