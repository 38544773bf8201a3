"""Restartable daily pipeline: fetch and land each source, then build silver, gold and the export."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.spine import Period
from kerbside.plans import gold, landing, silver
from kerbside.plans.journal import Journal
from kerbside.plans.live import Crawler, get_recorded_seeds
from kerbside.storage.bronze import BronzeStore
from kerbside.storage.tables import ParquetTables
from kerbside.storage.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRun:
    """A daily pipeline run, with its crawl seeds and storage for responses, datasets and tables.

    With ``fail_on_error``, a failed request aborts the run and that source keeps its old dataset.
    """

    crawl: Crawler
    seeds: DataFrame
    bronze: BronzeStore
    warehouse: Warehouse
    period: Period = gold.REPORTING_PERIOD
    fail_on_error: bool = True

    def run(self, journal: Journal) -> DataFrame:
        """Run the tasks not yet recorded in the journal and return the journal entries."""
        initial_tasks = {
            "geography": self._geography,
            "layers": self._layers,
            "map": self._map,
        }
        journal.run_side_by_side({**initial_tasks, "incidents": self._incidents})
        journal.run_side_by_side({"census": self._census, "weather": self._weather})
        journal.run_in_order({"silver": self._silver, "gold": self._gold})
        return journal.entries()

    def _geography(self) -> dict[str, int]:
        request_count = self.crawl.fetch_geography(self.seeds)
        return self._land(request_count, [landing.deliver_geography(self.crawl.store)])

    def _layers(self) -> dict[str, int]:
        request_count = self.crawl.fetch_layers(self.seeds)
        builders = landing.deliver_council_points, landing.deliver_collection_routes
        return self._land(
            request_count, [build(self.crawl.store) for build in builders]
        )

    def _map(self) -> dict[str, int]:
        request_count = self.crawl.fetch_map(self.seeds)
        return self._land(request_count, [landing.deliver_map_nodes(self.crawl.store)])

    def _incidents(self) -> dict[str, int]:
        request_count = self.crawl.fetch_incidents(self.seeds)
        return self._land(request_count, [landing.deliver_incidents(self.crawl.store)])

    def _census(self) -> dict[str, int]:
        geography = self.crawl.geography()
        request_count = self.crawl.fetch_census(geography)
        return self._land(
            request_count, [landing.deliver_census(self.crawl.store, geography)]
        )

    def _weather(self) -> dict[str, int]:
        geography = self.crawl.geography()
        request_count = self.crawl.fetch_weather(geography, date.today())
        return self._land(
            request_count, [landing.deliver_weather(self.crawl.store, geography)]
        )

    def _silver(self) -> dict[str, int]:
        silver.write_silver_tables(self.bronze, self.warehouse)
        silver_tables = self.warehouse.read_all(list(silver.TABLE_BUILDERS))
        return {
            "requests": 0,
            "row_count": sum(table.count() for table in silver_tables),
        }

    def _gold(self) -> dict[str, int]:
        gold.write_gold_tables(self.warehouse, self.period)
        return {"requests": 0, "row_count": gold.read_export(self.warehouse).count()}

    def _land(
        self, request_count: int, batches: Sequence[landing.Delivery]
    ) -> dict[str, int]:
        landing.land(self.bronze, batches, self.fail_on_error)
        bronze_dfs = [
            self.bronze.read(name) for batch in batches for name in batch.datasets
        ]
        return {
            "requests": request_count,
            "row_count": sum(df.count() for df in bronze_dfs),
        }


def run_daily_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on recorded responses, tolerating failed ones, and return the journal."""
    recorded_tables = ParquetTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    crawler = Crawler.replaying(recorded_tables)
    seeds = get_recorded_seeds(recorded_tables)
    daily_run = DailyRun(
        crawler, seeds, BronzeStore.scratch(spark), warehouse, fail_on_error=False
    )
    return daily_run.run(Journal(warehouse))
