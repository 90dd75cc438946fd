"""Stored vectors, counts and top-k lists, updated incrementally from batches of rating events.

Each batch reads only the buckets of the affected users and items, and only those are paired,
scored and rewritten. Replayed or stale events have no effect.
"""

from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, expr

from shelfmate.operators.cooccurrence import (
    cooccurrence_delta,
    counts_and_large_groups,
    to_rating_members,
    upper_triangle_counts,
)
from shelfmate.operators.joins import anti_join, join_one_to_one, semi_join
from shelfmate.operators.pairs import (
    ITEM_PAIR,
    LargeGroups,
    find_large_groups,
    symmetrize,
)
from shelfmate.operators.ratings import (
    USER_ITEM_KEY,
    latest_ratings,
    filter_valid_events,
)
from shelfmate.operators.scoring import (
    LIST_LENGTH,
    top_k_items,
    partial_scores,
    filter_ratings_by_users,
)
from shelfmate.operators.vectors import (
    USER_VECTOR_COLUMNS,
    VECTOR_CHUNK_SIZE,
    pack_vectors,
    unpack_vectors,
)
from shelfmate.plans.store import Change, IncrementalTables
from shelfmate.plans.upserts import filter_newer_rows
from shelfmate.sources.scratch import materialize, scratch_scope
from shelfmate.sources.sizes import (
    union_by_position,
    filter_rows,
    project,
    get_size,
    aggregate_by_keys,
)


class StoredUserVectors(IncrementalTables):
    """Maintains each user's rating vector, with the ``seq`` of the event that set each entry.

    Vectors are stored in chunks that each span ``PIECE_SPAN`` item ids, which bounds the row size
    and lets a batch rewrite only the chunks it changes.
    """

    KEY = ["user_id", "piece"]
    LISTS = {**USER_VECTOR_COLUMNS, "seq": "seqs"}
    PIECE_SPAN = VECTOR_CHUNK_SIZE

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        chunk_id = expr(f"item_id DIV {self.PIECE_SPAN} - int(item_id < 0)")
        entries = latest_ratings(batch, "seq").withColumn("piece", chunk_id)
        if self.store.has("vectors"):
            entries = materialize(entries)
            stored_vectors = self.store.read(
                "vectors", matching=project(entries, *self.KEY)
            )
            existing = materialize(unpack_vectors(stored_vectors, self.KEY, self.LISTS))
            updates = materialize(
                filter_newer_rows(entries, existing, USER_ITEM_KEY).drop("previous")
            )
            if not get_size(updates).rows:
                return {}
            affected_entries = semi_join(existing, project(updates, *self.KEY))
            entries = join_one_to_one(
                affected_entries, updates, USER_ITEM_KEY, "left_anti"
            ).unionByName(updates)
        return {
            "vectors": Change(
                self.KEY, upserted=pack_vectors(entries, self.KEY, self.LISTS)
            )
        }

    def vectors(self) -> DataFrame:
        """Return unchunked vectors as ``(user_id, item_ids, ratings, last_seq)``."""
        entries = unpack_vectors(self.store.read("vectors"), "user_id", self.LISTS)
        full_vectors = pack_vectors(entries, "user_id", self.LISTS)
        return full_vectors.withColumn("last_seq", array_max("seqs")).drop("seqs")


class StoredCooccurrence(IncrementalTables):
    """Maintains the ``rated`` user-item pairs and co-occurrence ``counts`` (smaller id first)."""

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        new_ratings = materialize(
            filter_valid_events(batch).select(*USER_ITEM_KEY).distinct()
        )
        if self.store.has("rated"):
            existing = materialize(
                self.store.read("rated", matching=project(new_ratings, "user_id"))
            )
            new_ratings = materialize(
                join_one_to_one(new_ratings, existing, USER_ITEM_KEY, "left_anti")
            )
            if not get_size(new_ratings).rows:
                return {}
            count_deltas = cooccurrence_delta(existing, new_ratings)
        else:
            count_deltas = upper_triangle_counts(new_ratings)
        return {
            "rated": Change(["user_id"], appended=new_ratings),
            "counts": Change(ITEM_PAIR, increments=count_deltas),
        }

    def counts(self) -> DataFrame:
        """Return the upper triangle of the matrix as ``(item_id, other_item_id, n_users)``."""
        return self.store.read("counts")

    def counts_with_growth(self, since: int) -> DataFrame:
        """Return the full matrix, with each count's increase since a commit in ``n_added``."""
        current = self.counts()
        previous = self.store.read("counts", like=current, as_of=since).toDF(
            *ITEM_PAIR, "n_before"
        )
        joined = current.join(previous, ITEM_PAIR, "left")
        return symmetrize(
            joined.selectExpr(
                *current.columns, "n_users - coalesce(n_before, 0) AS n_added"
            )
        )


class StoredModel(IncrementalTables):
    """Maintains all tables needed for scoring, so any process can score given only the path.

    The tables are the current ``ratings`` by user, ``raters`` by item, co-occurrence ``counts`` for
    regular users, and ``giants``: the items of heavy users, who are excluded from the counts.
    """

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        updates = materialize(latest_ratings(batch, "seq"))
        if not self.store.has("ratings"):
            counts, large_groups = counts_and_large_groups(updates)
            heavy_user_items = large_groups and project(
                large_groups.members, user_id="giant", item_id="item_id"
            )
            return self._first_changes(updates, counts, heavy_user_items)
        existing = materialize(
            self.store.read("ratings", matching=project(updates, "user_id"))
        )
        updates = materialize(filter_newer_rows(updates, existing, USER_ITEM_KEY))
        if not get_size(updates).rows:
            return {}
        new_ratings = project(filter_rows(updates, "previous IS NULL"), *USER_ITEM_KEY)
        counts, heavy_user_items = self._grown(
            project(existing, *USER_ITEM_KEY), new_ratings
        )
        counts_change = Change(ITEM_PAIR, increments=materialize(symmetrize(counts)))
        return self._model_changes(
            project(updates, *existing.columns),
            new_ratings,
            counts_change,
            heavy_user_items,
        )

    def score(
        self,
        users: DataFrame,
        k: int = LIST_LENGTH,
        pending: Mapping[str, Change] | None = None,
    ) -> DataFrame:
        """Return the top-k items for ``users`` from the stored tables and ``pending`` changes."""
        ratings, counts, large_groups = self._needed_for(users, pending or {})
        return top_k_items(ratings, counts, k, giants=large_groups)

    def terms(self, users: DataFrame) -> DataFrame:
        """Return the individual terms of every score for ``users``; see ``partial_scores``."""
        return partial_scores(*self._needed_for(users, {}))

    def _needed_for(
        self, users: DataFrame, pending: Mapping[str, Change]
    ) -> tuple[DataFrame, DataFrame, LargeGroups | None]:
        """Read the ratings of ``users``, the counts for only their items, and heavy-user items."""
        commit = self.store.last_commit()

        def read_table(name: str, matching: DataFrame | None = None) -> DataFrame:
            return self.store.read(
                name, matching, as_of=commit, pending=pending.get(name)
            )

        ratings = materialize(read_table("ratings", project(users, "user_id")))
        large_groups = None
        if self.store.has("giants") or "giants" in pending:
            large_groups = LargeGroups(
                materialize(
                    read_table("giants").selectExpr("user_id AS giant", "item_id")
                )
            )
        return ratings, read_table("counts", project(ratings, "item_id")), large_groups

    def _grown(
        self, existing: DataFrame, new_ratings: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the unordered-pair count deltas and heavy-user items produced by new ratings.

        When a user becomes a heavy user, their existing pairs are subtracted from the counts.
        """
        existing, heavy_item_dfs = (
            materialize(semi_join(existing, project(new_ratings, "user_id"))),
            [],
        )
        if self.store.has("giants"):
            stored_heavy_items = self.store.read(
                "giants", matching=project(new_ratings, "user_id")
            )
            known_heavy_users = materialize(
                aggregate_by_keys(stored_heavy_items, "user_id")
            )
            heavy_item_dfs.append(semi_join(new_ratings, known_heavy_users))
            existing, new_ratings = (
                materialize(anti_join(df, known_heavy_users))
                for df in (existing, new_ratings)
            )

        def read_raters(items: DataFrame) -> DataFrame:
            return self.store.read("raters", matching=items).unionByName(new_ratings)

        new_large_groups = find_large_groups(
            to_rating_members(union_by_position(existing, new_ratings)), read_raters
        )
        if not new_large_groups:
            return cooccurrence_delta(existing, new_ratings), (
                union_by_position(*heavy_item_dfs) if heavy_item_dfs else None
            )
        new_heavy_users = project(new_large_groups.members, user_id="giant")
        regular_user_dfs = (
            materialize(anti_join(df, new_heavy_users))
            for df in (existing, new_ratings)
        )
        count_deltas = cooccurrence_delta(*regular_user_dfs)
        heavy_item_dfs.append(
            project(new_large_groups.members, user_id="giant", item_id="item_id")
        )
        return count_deltas.union(
            _negated_counts(semi_join(existing, new_heavy_users))
        ), union_by_position(*heavy_item_dfs)

    @classmethod
    def _first_changes(
        cls, ratings: DataFrame, counts: DataFrame, heavy_user_items: DataFrame | None
    ) -> dict[str, Change]:
        """Build the initial load. Counts are already totals, so upsert them without aggregating."""
        counts_change = Change(ITEM_PAIR, upserted=materialize(counts))
        return cls._model_changes(ratings, ratings, counts_change, heavy_user_items)

    @staticmethod
    def _model_changes(
        updates: DataFrame,
        new_ratings: DataFrame,
        counts_change: Change,
        heavy_user_items: DataFrame | None,
    ) -> dict[str, Change]:
        changes = {
            "ratings": Change(USER_ITEM_KEY, upserted=updates),
            "raters": Change(
                ["item_id"], appended=project(new_ratings, "item_id", "user_id")
            ),
            "counts": counts_change,
        }
        return changes | (
            {"giants": Change(["user_id"], appended=heavy_user_items)}
            if heavy_user_items
            else {}
        )


class StoredRecommendations(StoredModel):
    """Maintains a stored model and each user's top-k recommendations in the ``lists`` table.

    A user is rescored when one of their ratings changes, or the counts for one of their items do.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = LIST_LENGTH):
        super().__init__(spark, path)
        self.k = k

    def changes(self, batch: DataFrame) -> dict[str, Change]:
        changes = super().changes(batch)
        if not changes:
            return {}
        if not self.store.has("ratings"):
            recommendations = self._first_lists(changes["ratings"].upserted, changes)
            return changes | {"lists": Change(["user_id"], recommendations)}
        affected_users = project(changes["ratings"].upserted, "user_id")
        new_ratings = project(changes["raters"].appended, *USER_ITEM_KEY)
        existing = self.store.read("ratings", matching=project(new_ratings, "user_id"))
        affected_users = materialize(
            affected_users.union(
                self._raters_of(existing.select(*USER_ITEM_KEY).union(new_ratings))
            )
        )
        return changes | {
            "lists": Change(["user_id"], self.score(affected_users, self.k, changes))
        }

    def lists(self) -> DataFrame:
        """Return a ``(user_id, rank, item_id, score)`` snapshot, unaffected by later commits."""
        return self.store.read("lists")

    def rank_changes(self, since: int) -> DataFrame:
        """Return entries whose ``old_rank`` at commit ``since`` differs from their ``new_rank``."""
        old_ranks = self.store.read("lists", as_of=since).select(
            *USER_ITEM_KEY, col("rank").alias("old_rank")
        )
        new_ranks = self.lists().select(*USER_ITEM_KEY, col("rank").alias("new_rank"))
        return old_ranks.join(new_ranks, USER_ITEM_KEY, "full").filter(
            "NOT old_rank <=> new_rank"
        )

    def without_users(self, users: DataFrame, path: str) -> Self:
        """Write a copy of the tables to ``path`` as if ``users`` had never rated anything.

        Their pairs are subtracted, and only users who shared an item with them are rescored. The
        new store has no history, so none of its files contain their rows; delete this store's
        directory to complete the erasure. The commit is atomic, so an interrupted run can be
        retried. If none of the users exist, nothing is written and ``self`` is returned.

        Stop any stream writing to these tables first. The new store inherits its checkpoint, so
        resuming the stream there does not replay the deleted ratings.
        """
        spark = self.store.spark
        target = type(self)(spark, path, self.k)
        with scratch_scope(spark):
            if target.store.last_commit():
                if not target.store.read(
                    "ratings", project(users, "user_id")
                ).isEmpty():
                    raise FileExistsError(
                        f"{path} holds tables that still have these users"
                    )
                return target
            deleted_ratings = materialize(
                self.store.read("ratings", matching=project(users, "user_id"))
            )
            if not get_size(deleted_ratings).rows:
                return self
            if self.checkpoint.exists():
                self.checkpoint.copy_into(target.store.folder)
            target.store.commit(
                self._remainder(project(deleted_ratings, *USER_ITEM_KEY)),
                self.store.last_batch(),
            )
        return target

    def _remainder(self, deleted_ratings: DataFrame) -> dict[str, Change]:
        deleted_users = materialize(aggregate_by_keys(deleted_ratings, "user_id"))
        ratings = materialize(anti_join(self.store.read("ratings"), deleted_users))
        ratings_to_subtract = deleted_ratings
        heavy_user_items = None
        if self.store.has("giants"):
            ratings_to_subtract = anti_join(
                deleted_ratings, self.store.read("giants").select("user_id")
            )
            heavy_user_items = materialize(
                anti_join(self.store.read("giants"), deleted_users)
            )
        counts_and_deltas = self.store.read("counts").union(
            symmetrize(_negated_counts(ratings_to_subtract))
        )
        counts = aggregate_by_keys(
            counts_and_deltas, *ITEM_PAIR, n_users="sum(n_users)"
        ).filter("n_users > 0")
        changes = self._first_changes(ratings, counts, heavy_user_items)
        affected_users = materialize(self._raters_of(deleted_ratings))
        rescored = self._first_lists(
            filter_ratings_by_users(ratings, affected_users), changes
        )
        recommendations = anti_join(self.lists(), affected_users).union(rescored)
        return changes | {"lists": Change(["user_id"], recommendations)}

    def _first_lists(
        self, ratings: DataFrame, changes: Mapping[str, Change]
    ) -> DataFrame:
        """Score ``ratings`` using the initial-load ``changes``, which contain the entire model."""
        heavy_user_change = changes.get("giants")
        members = heavy_user_change and materialize(
            project(heavy_user_change.appended, giant="user_id", item_id="item_id")
        )
        large_groups = members and LargeGroups(members)
        return top_k_items(
            ratings, changes["counts"].upserted, self.k, giants=large_groups
        )

    def _raters_of(self, ratings: DataFrame) -> DataFrame:
        items = materialize(aggregate_by_keys(ratings, "item_id"))
        return aggregate_by_keys(self.store.read("raters", matching=items), "user_id")


def _negated_counts(ratings: DataFrame) -> DataFrame:
    return upper_triangle_counts(ratings).withColumn("n_users", -col("n_users"))
