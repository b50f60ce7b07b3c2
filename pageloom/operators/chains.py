"""Traverse next-page links in a table of pages without loading an entire chain into one task.

Each page links to at most one next page; chains may merge, break or form cycles. Two steps keep the
number of joins small regardless of chain length:

1. Pages likely to be in the same chain are sorted together, and each Arrow batch is split into
   *runs* of consecutive pages. The sort order affects only performance.
2. The much smaller graph of runs is traversed by pointer doubling, so n runs take log2(n) joins.

A run is identified by the URL of its last page, and a page's `depth` is its 1-based position from that end.
A *jump* is an edge from a `run` to a later one, `to_run`, which it enters at depth `to_entry`; `gained` is
the distance in pages between the ends of the two runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag
from pyspark.sql.types import StructType

from pageloom.operators.skew import salted_join, skew_join
from pageloom.storage import materialize

_DOUBLINGS_PER_PASS = 2
_PAGES_PER_VISIT = 1_000
_NO_LIMIT = "CAST(NULL AS BIGINT) AS page_limit"


class PageChainIndex:
    """An index over `pages`, which has one row per `scope` and `url`, and a nullable `next_url`.

    Links are resolved within their scope. `near` lists sort keys that approximate chain order within a scope.
    """

    def __init__(
        self, pages: DataFrame, scope: Sequence[str], near: Sequence[Column | str]
    ):
        self.scope = list(scope)
        self._page_key = [*scope, "url"]
        self._run_key = [*scope, "run"]
        self._jumps_by_level: dict[int, DataFrame] = {}
        sort_cols = [*scope, *near, "url"]
        schema = (
            StructType(list(pages.schema)).add("run", "string").add("depth", "long")
        )
        sorted_pages = pages.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        runs = sorted_pages.mapInArrow(partial(_split_into_runs, self.scope), schema)
        self.pages = materialize(runs, "runs", lasting=True)

    def walk(
        self, starts: DataFrame, key: str, already_read: DataFrame | None = None
    ) -> DataFrame:
        """Return the distinct pages visited by each walk, with `key` and `page_seq`.

        `starts` has one row per `key`, with the scope, the first `url` and `pages`, the number of pages read
        so far. A walk stops at a page with no known successor, or before a page it has visited or that is
        in `already_read` (`key`, `url`). An optional `page_limit` column sets the maximum `page_seq`.
        """
        walk_key = list(dict.fromkeys([key, *self.scope]))
        limit_expr = "page_limit" if "page_limit" in starts.columns else _NO_LIMIT
        start_pages = skew_join(
            starts, self.pages.select(*self._run_key, "url", "depth"), self._page_key
        )
        first_visits = start_pages.selectExpr(
            *walk_key, limit_expr, "run", "depth AS entry", "pages + depth AS through"
        )
        # A cycle re-enters one run; on that visit, only pages with a depth above the first entry are new.
        first_entry = lag("entry", 1, 0).over(
            Window.partitionBy(*walk_key, "run").orderBy("through")
        )
        visits = self._all_visits(first_visits, walk_key).withColumn(
            "first_entry", first_entry
        )
        visited_pages = (
            salted_join(
                visits,
                self.pages,
                self._run_key,
                [key, "run"],
                fan_out=_PAGES_PER_VISIT,
            )
            .filter("depth <= entry AND depth > first_entry")
            .withColumn("page_seq", expr("through - depth + 1"))
            .filter("page_limit IS NULL OR page_seq <= page_limit")
            .drop(
                "run", "depth", "entry", "first_entry", "through", "hops", "page_limit"
            )
        )
        visited_pages = materialize(visited_pages, "trail")
        if already_read is None:
            return visited_pages
        repeats = (
            visited_pages.join(already_read, [key, "url"], "semi")
            .groupBy(key)
            .agg(F.min("page_seq").alias("repeat_at"))
        )
        joined = skew_join(visited_pages, repeats, [key], "left")
        return materialize(
            joined.filter("repeat_at IS NULL OR page_seq < repeat_at").drop(
                "repeat_at"
            ),
            "trail",
        )

    def reachable(self, starts: DataFrame) -> DataFrame:
        """Return the pages reachable from any of `starts` (scope, url), using a single multi-source traversal."""
        start_pages = self.pages.join(
            starts.select(self._page_key).distinct(), self._page_key
        )
        first_visits = start_pages.selectExpr(
            *self._run_key, _NO_LIMIT, "depth AS entry", "depth AS through"
        )
        max_depths = (
            self._all_visits(first_visits, self.scope)
            .groupBy(self._run_key)
            .agg(F.max("entry").alias("entry"))
        )
        return (
            self.pages.join(max_depths, self._run_key)
            .filter("depth <= entry")
            .drop("run", "depth", "entry")
        )

    def ends(self) -> DataFrame:
        """Return the outcome of a walk from each page: its `ending` status, `last_url` and `pages_left`."""
        state = self._exits().selectExpr(
            *self._run_key,
            "coalesce(to_run, run) AS to_run",
            "coalesce(gained, 0) AS gained",
            """CASE WHEN next_url IS NULL THEN 'complete' WHEN to_run IS NULL THEN 'failed'
                    WHEN to_run = run THEN 'cycle' END AS ending""",
        )
        # Each pass resolves the remaining runs closest to a chain end. If it resolves none, only cycles remain.
        previous_count = None
        while True:
            state = materialize(state, "chain-ends")
            unresolved = state.filter("ending IS NULL")
            unresolved_count = unresolved.count()
            if unresolved_count in (0, previous_count):
                break
            previous_count = unresolved_count
            state = state.filter("ending IS NOT NULL").unionByName(
                self._compose(unresolved, state)
            )
        is_cycle = "coalesce(ending, 'cycle') = 'cycle'"
        return self.pages.join(state, self._run_key).selectExpr(
            *self._page_key,
            "coalesce(ending, 'cycle') AS ending",
            f"if({is_cycle}, NULL, to_run) AS last_url",
            f"if({is_cycle}, NULL, depth + gained) AS pages_left",
        )

    def _all_visits(self, first_visits: DataFrame, walk_key: list[str]) -> DataFrame:
        """Expand each walk's first visit into all of its visits by pointer doubling.

        A visit enters a `run` at depth `entry` after `hops` earlier runs, and leaves it at page `through`.
        Each level doubles the known visits, until no walk reaches the maximum hop count or no jump is that long.
        """
        visits = first_visits.withColumn("hops", expr("0L"))
        for level in count():
            if self._jumps(level).isEmpty():
                return visits
            next_run_expr = "if(through >= page_limit, NULL, to_run)"
            stack_args = f"run, entry, through, hops, {next_run_expr}, to_entry, through + gained, hops + {2**level}"
            visits = (
                skew_join(visits, self._jumps(level), self._run_key, "left")
                .selectExpr(
                    *walk_key,
                    "page_limit",
                    f"stack(2, {stack_args}) AS (run, entry, through, hops)",
                )
                .filter("run IS NOT NULL")
                .groupBy(*walk_key, "page_limit", "run", "entry")
                .agg(F.min("through").alias("through"), F.min("hops").alias("hops"))
            )
            if (level + 1) % _DOUBLINGS_PER_PASS == 0:
                visits = materialize(visits, "visits")
                if visits.filter(f"hops = {2 ** (level + 1) - 1}").isEmpty():
                    return visits

    def _jumps(self, level: int) -> DataFrame:
        """Return the jumps spanning 2^level runs, cached for later walks. Short chains drop out at higher levels."""
        if level not in self._jumps_by_level:
            if level == 0:
                jumps = self._exits().filter("to_run IS NOT NULL").drop("next_url")
            else:
                jumps = self._compose(self._jumps(level - 1), self._jumps(level - 1))
            self._jumps_by_level[level] = materialize(jumps, "jumps", lasting=True)
        return self._jumps_by_level[level]

    def _exits(self) -> DataFrame:
        """Return each run with its last page's `next_url` and, if that page is known, the jump to it."""
        targets = self.pages.selectExpr(
            *self.scope,
            "url AS next_url",
            "run AS to_run",
            "depth AS to_entry",
            "depth AS gained",
        )
        last_pages = self.pages.filter("depth = 1").select(*self._run_key, "next_url")
        return skew_join(last_pages, targets, [*self.scope, "next_url"], "left")

    def _compose(self, first: DataFrame, second: DataFrame) -> DataFrame:
        """Compose each jump in `first` with the following jump in `second`, summing their distances."""
        first_jumps = first.selectExpr(
            *self.scope, "run AS from_run", "to_run AS run", "gained AS gained_first"
        )
        composed_cols = {
            "run": col("from_run"),
            "gained": expr("gained_first + gained"),
        }
        joined = skew_join(first_jumps, second, self._run_key)
        return joined.withColumns(composed_cols).drop("from_run", "gained_first")


def _split_into_runs(
    scope: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scope_values = [batch[name].to_pylist() for name in scope]
        index_by_key = {
            page_key: index
            for index, page_key in enumerate(
                zip(*scope_values, batch["url"].to_pylist())
            )
        }
        successors = [
            index_by_key.get(page_key)
            for page_key in zip(*scope_values, batch["next_url"].to_pylist())
        ]
        link_targets = set(successors)
        last_pages = [0] * batch.num_rows
        depths = [0] * batch.num_rows
        # Visit chain heads first to keep runs long. Any pages still unvisited after that belong to cycles.
        for page in sorted(range(batch.num_rows), key=link_targets.__contains__):
            run = []
            while page is not None and not depths[page]:
                depths[page] = -1
                run.append(page)
                page = successors[page]
            for depth, run_page in enumerate(reversed(run), 1):
                last_pages[run_page], depths[run_page] = run[-1], depth
        run_ids = batch["url"].take(pa.array(last_pages, pa.int64()))
        yield batch.append_column("run", run_ids).append_column(
            "depth", pa.array(depths, pa.int64())
        )
