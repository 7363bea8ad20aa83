"""Spark SQL script runner, for teams that maintain their alert rules in SQL."""

import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.run import Run
from haulwatch.session import build_session, fork_session
from haulwatch.settings import Settings

# Match quoted text and hints first, so semicolons and comment markers inside them stay literal.
TOKEN_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*' | "(?:\\.|[^"\\])*" | `[^`]*` | /\*\+.*?\*/
      | (?P<comment> --[^\n]* | /\*.*?\*/ ) | (?P<end> ; | \Z ) | .""",
    re.DOTALL | re.VERBOSE,
)
BLOCK_START_PATTERN = re.compile(
    r"(?i)(?:^|:|(?<=\bBEGIN)|\b(?:THEN|ELSE|DO|LOOP|REPEAT))\s*\bBEGIN\b"
)
BLOCK_END_PATTERN = re.compile(
    r"(?i)\s*END(?:\s+(?!(?:IF|CASE|WHILE|LOOP|REPEAT|FOR)\b)\w+)?\s*"
)


def split_statements(script: str) -> Iterator[str]:
    """Yield each statement with comments stripped. A ``BEGIN ... END`` block is one statement."""
    # `clause` holds the text since the last semicolon, excluding quoted text.
    statement, clause, depth = "", "", 0
    for token in TOKEN_PATTERN.finditer(script):
        if token["end"] is None:
            statement += " " if token["comment"] else token[0]
            clause += token[0] if len(token[0]) == 1 else " "
            continue
        depth += len(BLOCK_START_PATTERN.findall(clause)) - bool(
            BLOCK_END_PATTERN.fullmatch(clause)
        )
        clause = ""
        if depth > 0 and token["end"]:
            statement += token[0]
        elif statement.strip():
            yield statement.strip()
            statement = ""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Execute each statement of a SQL script. The script path is the only CLI argument."""
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 1:
        raise SystemExit("usage: haulwatch-sql SCRIPT")
    script = Path(argv[0]).read_text(encoding="utf-8")
    spark = spark or build_session()
    for statement in split_statements(script):
        spark.sql(statement)


@job
def sql_script_job(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Run the alerting SQL script and summarise the alerts it writes.

    The script runs in an isolated session, so its config and views do not leak into the caller's.
    Each output folder has one database. Subsequent runs append alerts under a new ``run_id``, and
    the ``enriched_history`` view shows the latest completed run.

    Returns:
        One row per vehicle and alert type, with the alert count, maximum value and latest
        timestamp.
    """
    run = Run(spark, settings, "sql_script_job")
    if run.settings.data_dir is None:
        raise ValueError("the alerting script reads its tables from data_dir")
    database = f"alerts_{uuid.uuid5(uuid.NAMESPACE_URL, run.folder.path).hex}"
    options = {
        "spark.haulwatch.dataDir": run.settings.data_dir,
        "spark.haulwatch.outputDir": (run.folder / database).path,
        "spark.haulwatch.database": database,
    }
    with resources.as_file(
        resources.files(__package__) / "alerting.sql"
    ) as script_path:
        main([str(script_path)], fork_session(spark, options))
    return (
        spark.table(f"{database}.enriched_history")
        .groupBy("vehicle_id", "alert_type", "vehicle_brand")
        .agg(
            F.count("*").alias("alerts"),
            F.max("alert_value").alias("max_value"),
            F.max("ts").alias("last_ts"),
        )
    )


if __name__ == "__main__":
    main()
