"""Heavy-hitter addresses in a stream, tracked with mergeable Misra-Gries summaries (Agarwal et al., 2012)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moatlog.functions.sql import case_when
from moatlog.operators.frames import aggregate, explode_variants, select
from moatlog.operators.ranking import top_k
from moatlog.sources.managed import Load, ManagedTable
from moatlog.streaming.runner import PURGE_GRACE_SECONDS, for_each_batch

# The 'all' side has a single counter, so it always holds the exact total log count.
_SIDES = {
    "source": {"address": "srcip"},
    "destination": {"address": "dstip"},
    "all": {"address": "''"},
}


class HeavyTalkers(ManagedTable):
    """Tracks up to ``counters`` addresses per side. After N logs, it undercounts by at most N / (counters + 1)."""

    def __init__(self, spark: SparkSession, root: str, counters: int = 800):
        super().__init__(spark, root, "side STRING, address STRING, sessions BIGINT")
        self._counters = counters

    def leaders(self, min_share: float = 0.005) -> DataFrame:
        """Return the addresses whose estimated count, a lower bound, is at least ``min_share`` of all logs."""
        total_subquery = "(SELECT max(sessions) FROM {summary} WHERE side = 'all')"
        query = f"SELECT * FROM {{summary}} WHERE side <> 'all' AND sessions >= {min_share} * {total_subquery}"
        return self.spark.sql(query, summary=self.read()).withColumnRenamed(
            "sessions", "approx_sessions"
        )

    def follow(
        self, sessions: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            sessions.select("srcip", "dstip"), self.add, checkpoint_dir, interval
        )

    def add(self, sessions: DataFrame, load: Load) -> None:
        if self.pending([load]):
            new_counts = explode_variants(
                sessions, ["1L AS sessions"], "side", _SIDES
            ).filter("address IS NOT NULL")
            self.rewrite(
                lambda summary: self._summarise(new_counts.unionByName(summary)),
                loads=[load],
            )
            self.purge(PURGE_GRACE_SECONDS)

    def _summarise(self, counts: DataFrame) -> DataFrame:
        """Keep the top counts per side, decrementing each by the largest evicted count."""
        merged = aggregate(counts, ["side", "address"], sessions="sum(sessions)")
        top_counts = top_k(
            merged, "sessions DESC, address", self._counters + 1, per=["side"]
        )
        max_evicted_count = f"max({case_when(f'place > {self._counters}', 'sessions')}) OVER (PARTITION BY side)"
        decremented = select(
            top_counts,
            "side",
            "address",
            sessions=f"sessions - coalesce({max_evicted_count}, 0)",
        )
        return decremented.filter("sessions > 0")
