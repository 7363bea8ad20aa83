"""A minimal Avro codec that encodes and decodes one value at a time."""

import io
import json
import struct

POINT_SCHEMA = {
    "type": "record",
    "name": "point",
    "fields": [{"name": "lat", "type": "double"}, {"name": "lon", "type": "double"}],
}
TIMESTAMP_MILLIS = {"type": "long", "logicalType": "timestamp-millis"}


def record(name: str, **fields: object) -> dict:
    """Build an Avro record schema."""
    field_schemas = [
        {"name": field_name, "type": field_type}
        for field_name, field_type in fields.items()
    ]
    return {"type": "record", "name": name, "fields": field_schemas}


def frame(schema_id: int, schema: dict, value: dict) -> bytes:
    """Encode a record with a schema registry header (magic byte and schema ID)."""
    return b"\0" + schema_id.to_bytes(4, "big") + encode(schema, value)


def encode(schema: str | list | dict, value: object) -> bytes:
    """Encode a value as Avro binary."""
    if isinstance(schema, list):
        branch = [option == "null" for option in schema].index(value is None)
        return encode("int", branch) + encode(schema[branch], value)
    if isinstance(schema, dict):
        if schema["type"] != "record":
            return encode(schema["type"], value)
        return b"".join(
            encode(field["type"], value[field["name"]]) for field in schema["fields"]
        )
    if schema in ("int", "long"):
        zigzag = 2 * value if value >= 0 else -2 * value - 1
        buffer = bytearray()
        while zigzag > 127:
            zigzag, low_bits = divmod(zigzag, 128)
            buffer.append(low_bits + 128)
        return bytes([*buffer, zigzag])
    if schema == "string":
        return encode("long", len(value.encode())) + value.encode()
    return b"" if schema == "null" else struct.pack("<d", value)


def decode(schema: str | list | dict, stream: io.BytesIO) -> object:
    """Decode the next value from the stream. Raise ValueError if it is truncated or malformed."""
    if isinstance(schema, list):
        branch = decode("int", stream)
        if not 0 <= branch < len(schema):
            raise ValueError("no such branch")
        return decode(schema[branch], stream)
    if isinstance(schema, dict):
        if schema["type"] != "record":
            return decode(schema["type"], stream)
        return {
            field["name"]: decode(field["type"], stream) for field in schema["fields"]
        }
    if schema in ("int", "long"):
        bits, zigzag = 32 if schema == "int" else 64, 0
        for shift in range(0, bits, 7):
            (byte,) = _read_exact(stream, 1)
            zigzag += (byte % 128) << shift
            if byte < 128 and zigzag < 2**bits:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError("number too long")
    if schema == "string":
        return _read_exact(stream, decode("long", stream)).decode()
    return None if schema == "null" else struct.unpack("<d", _read_exact(stream, 8))[0]


def decode_single_record(schema: dict, body: bytes) -> dict | None:
    """Decode ``body``, returning None unless it contains exactly one valid record."""
    stream = io.BytesIO(body)
    try:
        value = decode(schema, stream)
    except ValueError:
        return None
    return None if stream.read() else value


def decode_message(message: dict, registry: list[dict]) -> dict:
    """Return the message with its ``schema_id`` and decoded ``record`` or failure ``reason``."""
    payload = message["payload"]
    result = {**message, "schema_id": None, "reason": None}
    if payload is None:
        return {**result, "reason": "null_payload"}
    if len(payload) < 5 or payload[0] != 0:
        return {**result, "reason": "bad_frame"}
    result["schema_id"] = int.from_bytes(payload[1:5], "big")
    schema = next(
        (row for row in registry if row["schema_id"] == result["schema_id"]), None
    )
    if schema is None:
        return {**result, "reason": "unknown_schema"}
    if schema["topic"] != message["topic"]:
        return {**result, "reason": "wrong_topic"}
    value = decode_single_record(json.loads(schema["definition"]), payload[5:])
    if value is None:
        return {**result, "reason": "bad_record"}
    return {**result, "schema_version": schema["schema_version"], "record": value}


def _read_exact(stream: io.BytesIO, size: int) -> bytes:
    data = stream.read(max(size, 0))
    if len(data) != size:
        raise ValueError("cut short")
    return data
