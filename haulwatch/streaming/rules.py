"""Run alert rules from a SQL script on the live feeds, so rule changes need no code changes.

See ``alert_rules.sql`` in this package for an example and the views that a script can query.
"""

import re
import sys
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulwatch import schemas
from haulwatch.catalog import job
from haulwatch.operators import feeds
from haulwatch.operators.alerts import current_alerts
from haulwatch.operators.keyed import filter_by_vehicles
from haulwatch.plans.script import split_statements
from haulwatch.run import Run
from haulwatch.session import build_session, fork_session
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import create_scratch_folder
from haulwatch.sinks.tables import AppendTable, KeyedTable, empty_dataframe
from haulwatch.streaming.live_speeds import LiveSpeeds
from haulwatch.streaming.runner import run_stream

FLUSH_INTERVAL = "1 second"
ALERTS = "vehicle_alerts"
ENRICHED = "enriched_alerts"
TARGET_SCHEMAS = {ALERTS: schemas.ALERT_SCHEMA, ENRICHED: schemas.ENRICHED_ALERT_SCHEMA}
BLOCK_PATTERN = re.compile(r"(?is)BEGIN\b(.*)\bEND")
INSERT = re.compile(r"(?is)INSERT\s+INTO\s+(\w+)\s+(.*)")


class RuleScript:
    """A loaded SQL rule script. INSERT queries become views; other statements run once on load."""

    def __init__(self, run: Run, script: str, speeds: DataFrame):
        self._run = run
        self._views: dict[str, list[str]] = {target: [] for target in TARGET_SCHEMAS}
        for target, schema in TARGET_SCHEMAS.items():
            empty_dataframe(run.spark, schema).createOrReplaceTempView(target)
        self.show(speeds)
        self._apply(script)

    def show(self, speeds: DataFrame, feeds_df: DataFrame | None = None) -> None:
        """Register the script's input views. The feed views are empty if ``feeds_df`` is None."""
        spark = self._run.spark
        feed_names = (feeds.POSITION_FEED, feeds.ENGINE_FEED)
        if feeds_df is None:
            feeds_df = feeds.both_feeds(
                *(
                    empty_dataframe(spark, schemas.INPUT_SCHEMAS[name])
                    for name in feed_names
                )
            )
        fixes, readings = feeds.split_feeds(feeds_df)
        fixes.select("*", feeds.location()).createOrReplaceTempView(feeds.POSITION_FEED)
        readings.createOrReplaceTempView(feeds.ENGINE_FEED)
        speeds.createOrReplaceTempView("vehicle_speed")
        self._run.inputs.description().createOrReplaceTempView("vehicle_description")

    def inserted(self, target: str) -> DataFrame:
        """Return the rows the script inserts into ``target``. Columns are matched by position."""
        spark = self._run.spark
        schema = StructType.fromDDL(TARGET_SCHEMAS[target])
        view_dfs = (spark.table(view).to(schema) for view in self._views[target])
        return reduce(
            DataFrame.union, view_dfs, empty_dataframe(spark, TARGET_SCHEMAS[target])
        )

    def _apply(self, script: str) -> None:
        for statement in split_statements(script):
            if block := BLOCK_PATTERN.fullmatch(statement):
                self._apply(block[1])
            elif insert := INSERT.fullmatch(statement):
                if (target := insert[1].lower()) not in TARGET_SCHEMAS:
                    raise ValueError(
                        f"rules insert into {' and '.join(TARGET_SCHEMAS)}, not {target}"
                    )
                # A view captures the SQL config in effect at this point in the script.
                view = f"_{target}_{len(self._views[target])}"
                columns = ", ".join(StructType.fromDDL(TARGET_SCHEMAS[target]).names)
                self._run.spark.sql(
                    f"CREATE TEMPORARY VIEW {view} ({columns}) AS {insert[2]}"
                )
                self._views[target].append(view)
            else:
                self._run.spark.sql(statement)


def run_rules(spark: SparkSession, settings: Settings | str, script: str) -> DataFrame:
    """Run the SQL text in ``script`` on the live feeds. See :func:`live_sql_rules_job`."""
    run = Run(fork_session(spark, {}), settings, "live_sql_rules_job")
    speeds = LiveSpeeds(run, feeds.POSITION_FEED)
    rules = RuleScript(run, script, speeds.waiting())
    history_tables = {
        name: AppendTable(run.folder / f"{name}_history", TARGET_SCHEMAS[name])
        for name in TARGET_SCHEMAS
    }
    current_tables = {
        name: KeyedTable(run.folder / name, TARGET_SCHEMAS[name], ["vehicle_id"])
        for name in TARGET_SCHEMAS
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # foreachBatch passes the batch in a separate session, which the script's views cannot see.
        batch_df = create_scratch_folder(run.spark).write_rows(batch_df)
        rules.show(speeds.advance(feeds.split_feeds(batch_df)[0], batch_id), batch_df)
        for target in TARGET_SCHEMAS:
            new_alerts = history_tables[target].append(rules.inserted(target), batch_id)
            new_alerts.createOrReplaceTempView(target)
            existing = filter_by_vehicles(
                current_tables[target].read(batch_id), new_alerts
            )
            current_tables[target].upsert(
                current_alerts(existing.unionByName(new_alerts)), batch_id
            )

    run_stream(
        run,
        run.inputs.both_streams(),
        process_batch,
        replayable=False,
        flush_every=FLUSH_INTERVAL,
    )
    rules.show(speeds.waiting())
    rules.inserted(ALERTS).createOrReplaceTempView(ALERTS)
    all_alerts = history_tables[ENRICHED].read().unionByName(rules.inserted(ENRICHED))
    join_keys = ["log_seq", "alert_type"]
    latest_alerts = current_alerts(all_alerts).select(
        *join_keys, F.lit(True).alias("is_current")
    )
    flagged_alerts = all_alerts.join(latest_alerts, join_keys, "left").fillna(
        {"is_current": False}
    )
    return flagged_alerts.select(*all_alerts.columns, "is_current")


@job
def live_sql_rules_job(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Run the bundled SQL script of alert rules and enrichment on the live feeds.

    All inserts run in one streaming query. Every alert is retained, and the latest per vehicle is
    upserted into ``vehicle_alerts`` and ``enriched_alerts``. Speeds are subject to the position
    feed's allowed lateness. Speed alerts are not written until the speed is final, but pending
    ones are included in the result.

    Returns:
        One row per enriched alert. ``is_current`` marks each vehicle's latest alert.
    """
    script_path = resources.files(__package__) / "alert_rules.sql"
    return run_rules(spark, settings, script_path.read_text(encoding="utf-8"))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a rule script until stopped. The script path is the only command-line argument.

    The Spark config ``spark.haulwatch.settings`` points to the TOML file defining the feed sources.
    """
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 1:
        raise SystemExit("usage: haulwatch-rules SCRIPT")
    spark = spark or build_session()
    settings = Settings.from_file(spark.conf.get("spark.haulwatch.settings"))
    settings = replace(
        settings, trigger_interval=settings.trigger_interval or FLUSH_INTERVAL
    )
    run_rules(spark, settings, Path(argv[0]).read_text(encoding="utf-8"))


if __name__ == "__main__":
    main()
