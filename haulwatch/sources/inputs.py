"""Read input tables from their configured sources using their declared schemas."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from haulwatch import schemas
from haulwatch.operators import feeds
from haulwatch.operators.wire import WriterSchema, load_writer_schemas
from haulwatch.settings import Settings
from haulwatch.sinks.folders import Folder
from haulwatch.sources import topics

FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


class Inputs:
    """Reads input tables by name."""

    def __init__(self, spark: SparkSession, settings: Settings | str):
        self.spark = spark
        self.settings = Settings.of(settings)

    def table(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self._load(name, self.spark.read, self.settings.source(name).path)

    def spread(self, name: str) -> DataFrame:
        """Read a table for costly per-row work, repartitioning if it has fewer files than cores."""
        df = self.table(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, starting from its earliest rows."""
        source = self.settings.source(name)
        reader, path = self.spark.readStream, source.path
        if source.format == "kafka":
            reader = reader.option("startingOffsets", "earliest")
        elif source.format in FILE_FORMATS:
            reader = reader.option("recursiveFileLookup", "true")
            if Folder(self.spark, path).is_file():
                # File streams require a directory or glob, so express a single file as a glob.
                parent, sep, filename = path.rpartition("/")
                path = f"{parent}{sep}{{{filename}}}"
        return self._load(name, reader, path)

    def is_topic(self, name: str) -> bool:
        """Return whether the source is a partitioned topic rather than a single ordered log."""
        return self.settings.source(name).holds_records

    def fixes(self) -> DataFrame:
        """Return the valid rows of the position feed, with flattened coordinates."""
        return feeds.valid_fixes(feeds.flatten(self.table("vehicle_location")))

    def readings(self) -> DataFrame:
        """Return the valid rows of the engine feed."""
        return feeds.valid_readings(self.table("vehicle_info"))

    def both_feeds(self) -> DataFrame:
        """Return the union of both feeds, including invalid rows, tagged by ``feed``."""
        return feeds.both_feeds(
            self.table("vehicle_location"), self.table("vehicle_info")
        )

    def both_streams(self) -> DataFrame:
        """Return the union of both feeds as a stream, tagged by ``feed``."""
        return feeds.both_feeds(
            self.stream("vehicle_location"), self.stream("vehicle_info")
        )

    def description(self) -> DataFrame:
        """Read the vehicle dimension table."""
        return self.table("vehicle_description")

    def writer_schemas(self) -> list[WriterSchema]:
        """Load the producers' writer schemas from the schema registry."""
        return load_writer_schemas(self.table("wire_schemas"))

    def dead_letters(self) -> list[DataFrame]:
        """Return the dead-letter records for each table decoded from a topic."""
        return [
            topics.dead_letters(
                name,
                self._open(name, self.spark.read, source.path),
                self.writer_schemas(),
            )
            for name, source in self.settings.sources.items()
            if name in topics.DECODED_TABLES and source.holds_records
        ]

    def check_schema(self, name: str) -> None:
        """Raise if source files lack a declared column, which would otherwise be read as nulls."""
        source = self.settings.source(name)
        if source.format not in ("parquet", "orc", "avro") or source.holds_records:
            return
        source_df = self.spark.read.load(
            source.path, source.format, **source.spark_options()
        )
        actual = {field.simpleString() for field in source_df.schema}
        expected = [
            field.simpleString()
            for field in StructType.fromDDL(schemas.INPUT_SCHEMAS[name])
        ]
        missing = [field for field in expected if field not in actual]
        if missing:
            raise ValueError(f"{name} lacks the declared columns {', '.join(missing)}")

    def _open(
        self, name: str, reader: DataFrameReader | DataStreamReader, path: str | None
    ) -> DataFrame:
        source = self.settings.source(name)
        schema = schemas.INPUT_SCHEMAS[name]
        reader = reader.format(source.format).options(**source.spark_options())
        if source.format in FILE_FORMATS:
            reader = reader.schema(
                topics.KAFKA_RECORD_SCHEMA if source.holds_records else schema
            )
        return reader.load(path)

    def _load(
        self, name: str, reader: DataFrameReader | DataStreamReader, path: str | None
    ) -> DataFrame:
        source = self.settings.source(name)
        schema = schemas.INPUT_SCHEMAS[name]
        df = self._open(name, reader, path)
        if source.holds_records:
            return topics.table_from_records(name, df, self.writer_schemas)
        return (
            df if source.format in FILE_FORMATS else df.to(StructType.fromDDL(schema))
        )
