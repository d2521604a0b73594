"""Apply insert and delete calls to a table with a unique key.

Each call is one input row, ordered by ``seq``. Rows with the same ``seq`` are duplicate deliveries
and are applied once. If the key already exists, the conflict policy applies: ``REPLACE`` overwrites
the whole row, including with nulls, ``IGNORE`` keeps the existing row, and ``ABORT`` keeps it and
reports an error. Keys are matched exactly and the empty string is a valid key. Rows with a null
key never conflict and cannot be deleted.

Every write is first compared with the stored rows. Only partitions with updated or deleted rows
are rewritten, new keys are appended, and a no-op batch modifies no files.

Jobs that take a ``data_dir`` apply its ``charity_writes`` and ``charity_removals``. They run
against a scratch copy of its ``charities`` unless a ``table`` is given.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import N_SALTS, with_neighbours
from almoner.schemas import HIGH_RATING_THRESHOLD, PROFILE_COLUMNS
from almoner.sources.tables import (
    MIN_PARTITIONS,
    delete_and_insert_rows,
    create_table,
    open_table,
    read_partitions_for_keys,
    create_scratch_database,
    create_scratch_table,
    unique_key,
)
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

logger = logging.getLogger(__name__)

CONFLICT_POLICY_PATTERN = r"(?i)\A(REPLACE|IGNORE|ABORT)\z"

# Serialize timestamps at full precision and independently of the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_rows(
    writes: DataFrame,
    table: str,
    on_conflict: str | Column = "REPLACE",
    output_dir: str | None = None,
) -> DataFrame:
    """Insert ``writes`` into ``table`` using a fixed conflict policy or a per-row policy column.

    ``writes`` has ``seq``, any subset of the table's columns and optionally ``on_conflict``.
    Missing columns are written as null, and unknown columns raise an error. A table without a
    unique key has no conflicts. Policies are case-insensitive, and null defaults to ``REPLACE``.

    Returns the ``seq``, ``key`` and ``outcome`` of each call: ``inserted``, ``replaced``,
    ``ignored``, ``aborted`` or ``bad_policy``. ``standing`` is true if the call's row is in the
    resulting table, and ``first_seq`` identifies the call that first inserted a new key. Aborted
    calls and invalid policies do not roll back the batch; they are logged and written to
    ``call_errors`` in ``output_dir``.
    """
    spark = writes.sparkSession
    ensure_checkpoint_dir(spark)
    is_fixed_policy = isinstance(on_conflict, str)
    if is_fixed_policy and on_conflict.upper() not in ("REPLACE", "IGNORE", "ABORT"):
        raise ValueError(
            f"The policy must be REPLACE, IGNORE or ABORT, not {on_conflict!r}."
        )
    row = build_row_struct(writes, table, may_have=("seq", "on_conflict"))

    raw_policy = F.coalesce(F.lit(on_conflict), F.lit("REPLACE"))
    key_name = unique_key(spark, table)
    key = F.col("key")
    seq = F.col("seq")
    policy = F.col("policy")
    writes = writes.select(
        seq,
        F.when(raw_policy.rlike(CONFLICT_POLICY_PATTERN), F.upper(raw_policy)).alias(
            "policy"
        ),
        row.alias("row"),
    ).withColumn(
        "key", F.col("row")[key_name] if key_name else F.lit(None).cast("string")
    )

    # Keep the last REPLACE for each key, or the first call if there is none. Calls with a null key
    # are deduplicated by seq only.
    is_replace = policy == "REPLACE"
    precedence = F.struct(
        is_replace, F.when(is_replace, seq).otherwise(F.bitwise_not(seq))
    )
    winning_call = F.max_by(F.struct(seq, "row"), precedence)
    deduped_writes = (
        writes.filter(policy.isNotNull())
        .groupBy(key, F.when(key.isNull(), seq))
        .agg(winning_call.alias("call"), F.max(is_replace).alias("wins"))
        .select(key, "call.*", "wins")
    )
    is_stored = F.when(F.col("stored_digest").isNotNull(), True)
    deduped_writes = (
        with_stored_digests(deduped_writes, table, keys=writes.select("row.*"))
        .withColumns(
            {"is_stored": is_stored, "wins": F.col("wins") | is_stored.isNull()}
        )
        .checkpoint()
    )
    outcomes = compute_call_outcomes(writes.drop("row"), deduped_writes.drop("row"))
    can_reject = not is_fixed_policy or on_conflict.upper() == "ABORT"
    if can_reject:
        outcomes = outcomes.checkpoint()
    apply_changes(deduped_writes.filter(F.col("wins")), table)

    if can_reject:
        errors = outcomes.filter(F.col("outcome").isin("aborted", "bad_policy"))
        errors_path = f"{output_dir or new_work_dir(spark, 'writes')}/call_errors"
        errors.drop("standing").write.json(errors_path, mode="overwrite")
        if n_rejected := errors.count():
            logger.error("%s refused %d calls, see %s", table, n_rejected, errors_path)
    return outcomes


def write_if_unchanged(updates: DataFrame, table: str) -> DataFrame:
    """Upsert rows only if the stored row is unchanged since it was read (compare-and-swap).

    Each row in ``updates`` has a unique key and an ``expected_digest``: the `row_digest` of the row
    it replaces, or null if none should exist. Returns each ``key`` with the ``digest`` of its new
    row and a ``holds`` flag that is true if the table now contains it. The write is idempotent.
    """
    ensure_checkpoint_dir(updates.sparkSession)
    key_name = unique_key(updates.sparkSession, table)
    if key_name is None:
        raise ValueError(f"{table} has no key to find a stored row by.")
    row = build_row_struct(updates, table, may_have=("expected_digest",))
    changes = updates.select(
        row[key_name].alias("key"), row.alias("row"), "expected_digest"
    )
    changes = with_stored_digests(changes, table, keys=updates).checkpoint()

    stored_digest = F.col("stored_digest")
    new_digest = row_digest(F.col("row"))
    matches_expected = stored_digest.eqNullSafe(F.col("expected_digest"))
    apply_changes(changes.filter(matches_expected), table)
    is_applied = matches_expected | stored_digest.eqNullSafe(new_digest)
    return changes.select("key", new_digest.alias("digest"), is_applied.alias("holds"))


def build_row_struct(df: DataFrame, table: str, may_have: Sequence[str] = ()) -> Column:
    """Build a struct matching the table schema, with nulls for columns missing from ``df``.

    Raises ``ValueError`` if ``df`` has a column that is in neither the schema nor ``may_have``.
    """
    schema = df.sparkSession.table(table).schema
    if unknown_columns := sorted(set(df.columns) - {*may_have, *schema.names}):
        raise ValueError(f"{table} has no column named {', '.join(unknown_columns)}.")
    fields = [
        (F.col(f.name) if f.name in df.columns else F.lit(None))
        .cast(f.dataType)
        .alias(f.name)
        for f in schema
    ]
    return F.struct(*fields)


def row_digest(row: Column) -> Column:
    """Return the SHA-256 digest of a row. Adding a null column does not change the digest."""
    return F.unhex(
        F.sha2(
            F.to_json(row, LOSSLESS_JSON_OPTIONS | {"ignoreNullFields": "true"}), 256
        )
    )


def with_stored_digests(changes: DataFrame, table: str, keys: DataFrame) -> DataFrame:
    """Add the ``stored_digest`` of the row in ``table`` for each ``key``, or null if there is none.

    ``keys`` must use the table's key column name. Only the partitions for those keys are read.
    """
    key_name = unique_key(changes.sparkSession, table)
    key = F.col("key")
    if key_name is None:
        return changes.withColumn("stored_digest", F.lit(None).cast("binary"))
    digests = read_partitions_for_keys(table, keys).select(
        F.col(key_name).alias("key"), row_digest(F.struct("*")).alias("stored_digest")
    )
    # Null keys bypass the join to avoid skew: they would all be shuffled to one task.
    return (
        changes.filter(key.isNotNull())
        .join(digests.filter(key.isNotNull()), "key", "left")
        .unionByName(changes.filter(key.isNull()), allowMissingColumns=True)
    )


def apply_changes(changes: DataFrame, table: str) -> None:
    """Upsert each ``row`` into ``table`` by ``key``; a null row deletes the key.

    ``changes`` must be the checkpointed output of `with_stored_digests`. Rows identical to the
    stored ones are skipped.
    """
    key_name = unique_key(changes.sparkSession, table) or "key"
    row = F.col("row")
    changed = changes.filter(~row_digest(row).eqNullSafe(F.col("stored_digest")))
    stale_keys = (
        changed.filter(F.col("stored_digest").isNotNull()).select("key").toDF(key_name)
    )
    delete_and_insert_rows(
        table, stale_keys, key_name, changed.filter(row.isNotNull()).select("row.*")
    )


def compute_call_outcomes(writes: DataFrame, deduped_writes: DataFrame) -> DataFrame:
    """Compute the outcome of each call in a `write_rows` batch, given the winning call per key."""
    key = F.col("key")
    seq = F.col("seq")
    policy = F.col("policy")

    # Salt the join key, since a single hot key may account for much of the batch.
    salted = writes.distinct().withColumn("salt", F.pmod(F.hash(seq), N_SALTS))
    key_states = deduped_writes.select(
        key, "is_stored", F.when(F.col("wins"), seq).alias("standing_seq")
    )
    salted_key_states = (
        salted.filter(key.isNotNull() & policy.isNotNull())
        .groupBy(key, "salt")
        .agg(F.min(F.min(seq)).over(Window.partitionBy(key)).alias("first_seq"))
        .join(key_states, "key")
        .withColumn(
            "first_seq", F.when(F.col("is_stored").isNull(), F.col("first_seq"))
        )
    )
    outcome = (
        F.when(policy.isNull(), "bad_policy")
        .when(key.isNull() | (seq == F.col("first_seq")), "inserted")
        .when(policy == "REPLACE", "replaced")
        .when(policy == "IGNORE", "ignored")
        .otherwise("aborted")
    )
    is_current = policy.isNotNull() & (
        key.isNull() | seq.eqNullSafe(F.col("standing_seq"))
    )
    return salted.join(salted_key_states, ["key", "salt"], "left").select(
        seq, key, outcome.alias("outcome"), is_current.alias("standing"), "first_seq"
    )


def delete_keys(
    spark: SparkSession,
    table: str,
    keys: str | Sequence[str] | DataFrame,
    column: str = "ein",
) -> None:
    """Delete rows whose ``column`` matches ``keys``: a single key, a sequence or a DataFrame.

    Only partitions containing a matching row are rewritten, so unmatched keys cause no writes.
    """
    ensure_checkpoint_dir(spark)
    if not isinstance(keys, DataFrame):
        key_array = F.lit([keys] if isinstance(keys, str) else list(keys)).cast(
            "array<string>"
        )
        keys = spark.tvf.explode(key_array).toDF(column)
    keys = keys.select(column).dropna().distinct()
    key_name = open_table(spark, table).key_name
    stored = read_partitions_for_keys(table, keys).select(*{column, key_name or column})
    matched = stored.dropna(subset=column).join(keys, column, "left_semi").checkpoint()
    delete_and_insert_rows(table, matched, column)


def upsert_replace(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Upsert all writes, keeping the latest for each key. Returns the table."""
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    writes = spark.read.parquet(f"{data_dir}/charity_writes.parquet")
    write_rows(writes.drop("called_at", "on_conflict"), table)
    return spark.table(table)


def insert_ignore(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Insert the first write for each new key and ignore conflicts. Returns the table."""
    table = table or create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )
    writes = spark.read.parquet(f"{data_dir}/charity_writes.parquet")
    write_rows(writes.drop("called_at", "on_conflict"), table, on_conflict="IGNORE")
    return spark.table(table)


def insert_abort(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert all writes, rejecting those that conflict. Returns the ``outcome`` of each call.

    The outcome is ``written``, ``conflict_stored`` or ``conflict_batch``. For conflicts within the
    batch, ``first_seq`` identifies the call that inserted the key.
    """
    table = table or create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )
    writes = spark.read.parquet(f"{data_dir}/charity_writes.parquet")
    outcomes = write_rows(writes.drop("called_at"), table, "ABORT", output_dir)

    first_seq = F.when(F.col("outcome") == "aborted", F.col("first_seq"))
    outcome = (
        F.when(F.col("outcome") == "inserted", "written")
        .when(first_seq.isNull(), "conflict_stored")
        .otherwise("conflict_batch")
    )
    return outcomes.select(
        "seq",
        F.col("key").alias("ein"),
        outcome.alias("outcome"),
        first_seq.alias("first_seq"),
    )


def insert_with_policy(
    spark: SparkSession,
    data_dir: str,
    keyed_table: str | None = None,
    unkeyed_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert all writes into a keyed and an unkeyed table, using each row's conflict policy.

    Returns the `write_rows` outcomes, tagged with a ``table_name`` of ``keyed`` or ``unkeyed``.
    Each table's errors are written to a subdirectory of that name.
    """
    snapshot_path = f"{data_dir}/charities.parquet"
    output_dir = output_dir or new_work_dir(spark, "writes")
    tables = {
        "keyed": keyed_table or create_scratch_table(spark, snapshot_path),
        "unkeyed": unkeyed_table
        or create_scratch_table(spark, snapshot_path, key="", for_append=True),
    }
    writes = spark.read.parquet(f"{data_dir}/charity_writes.parquet").drop("called_at")

    keyed_outcomes, unkeyed_outcomes = (
        write_rows(writes, table, F.col("on_conflict"), f"{output_dir}/{name}").select(
            F.lit(name).alias("table_name"), "seq", "outcome", "standing"
        )
        for name, table in tables.items()
    )
    return (
        keyed_outcomes.unionByName(unkeyed_outcomes)
        .join(writes.select("seq", "ein").distinct(), "seq")
        .select("table_name", "seq", "ein", "outcome", "standing")
    )


def remove_charities(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Delete every key listed in ``charity_removals``. Returns the table."""
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    delete_keys(
        spark, table, spark.read.parquet(f"{data_dir}/charity_removals.parquet")
    )
    return spark.table(table)


def charity_table_lifecycle(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Create a profile table with no initial snapshot, then insert, query and delete rows.

    Returns the table contents after the inserts, with the ``seq`` of the call that wrote each row
    and ``high_rated`` and ``removed`` flags.
    """
    n_partitions = MIN_PARTITIONS if table else 0
    table = table or f"{create_scratch_database(spark)}.charities"
    writes = spark.read.parquet(f"{data_dir}/charity_writes.parquet")
    removals = spark.read.parquet(f"{data_dir}/charity_removals.parquet")

    create_table(spark, table, {**PROFILE_COLUMNS, "seq": "INTEGER"}, n_partitions)
    write_rows(writes.drop("called_at", "on_conflict"), table)

    # Exclude NaN, which Spark treats as greater than any number.
    is_high_rated = F.coalesce(
        (F.col("rating") > HIGH_RATING_THRESHOLD) & ~F.isnan("rating"), F.lit(False)
    )
    snapshot = spark.table(table).select(
        "seq", "ein", "name", "rating", is_high_rated.alias("high_rated")
    )
    snapshot = snapshot.checkpoint()

    delete_keys(spark, table, removals)
    remaining = spark.table(table).select("seq", F.lit(False).alias("removed"))
    return snapshot.join(remaining, "seq", "left").fillna({"removed": True})


def replay_write_journal(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay writes and removals in ``seq`` order, using each write's conflict policy.

    Rejected ``ABORT`` calls and calls with an unknown policy are written to ``journal_errors``.
    Returns the final table, with the ``source_seq`` of the write that produced each row, if any.
    """
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    ensure_checkpoint_dir(spark)
    writes = spark.read.parquet(f"{data_dir}/charity_writes.parquet")
    removals = spark.read.parquet(f"{data_dir}/charity_removals.parquet")

    # Checkpoint existing null-key rows first, as they cannot be distinguished from new ones later.
    is_null_key = F.col("ein").isNull()
    spark.catalog.refreshTable(table)
    existing_null_key_rows = spark.table(table).filter(is_null_key).checkpoint()
    changes = apply_journal(writes, removals, table, output_dir)

    source_seqs = changes.select(F.col("key").alias("ein"), "source_seq").dropna()
    new_null_key_rows = changes.filter(F.col("key").isNull()).select(
        "row.*", "source_seq"
    )
    return (
        spark.table(table)
        .filter(~is_null_key)
        .join(source_seqs, "ein", "left")
        .unionByName(new_null_key_rows)
        .unionByName(existing_null_key_rows, allowMissingColumns=True)
    )


def apply_journal(
    writes: DataFrame,
    removals: DataFrame,
    table: str,
    output_dir: str | None = None,
    effects: DataFrame | None = None,
) -> DataFrame:
    """Apply writes and removals to ``table``, and write rejected calls to ``journal_errors``.

    Returns the last effective call for each ``key``, plus every null-key write. Each has its
    ``source_seq``, its ``row`` (null for a removal) and the net ``change`` across the batch:
    ``added``, ``changed``, ``removed`` or ``none``.

    Pass ``effects`` to reuse the result of `compute_journal_effects` for the same calls.
    """
    spark = writes.sparkSession
    output_dir = output_dir or new_work_dir(spark, "journal")

    # Effects depend on keys, not payloads, so full rows are joined only for the winning calls.
    if effects is None:
        effects = compute_journal_effects(writes, removals, table).checkpoint()
    (
        effects.filter(F.col("effect").isin("refused", "unknown_policy"))
        .select("seq", "ein", "on_conflict", F.col("effect").alias("error"))
        .write.json(f"{output_dir}/journal_errors", mode="overwrite")
    )

    # Group null-key writes by seq so that each one is kept.
    last_calls = (
        effects.filter(
            F.col("seq").isNotNull() & F.col("effect").isin("written", "removed")
        )
        .groupBy("ein", F.when(F.col("ein").isNull(), F.col("seq")))
        .agg(F.max(F.struct("seq", "is_removal")).alias("call"))
        .select(F.col("ein").alias("key"), "call.*")
    )
    row = build_row_struct(writes, table, may_have=("seq", "called_at", "on_conflict"))
    payloads = writes.dropDuplicates(["seq"]).select("seq", row.alias("row"))
    changes = (
        with_stored_digests(
            last_calls, table, keys=_select_journal_keys(writes, removals)
        )
        .join(payloads, "seq", "left")
        .withColumn("row", F.when(~F.col("is_removal"), F.col("row")))
        .select("key", F.col("seq").alias("source_seq"), "row", "stored_digest")
        .checkpoint()
    )
    apply_changes(changes, table)

    stored_digest = F.col("stored_digest")
    new_digest = row_digest(F.col("row"))
    change_type = (
        F.when(stored_digest.eqNullSafe(new_digest), "none")
        .when(stored_digest.isNull(), "added")
        .when(new_digest.isNull(), "removed")
        .otherwise("changed")
    )
    return changes.select("key", "source_seq", "row", change_type.alias("change"))


def compute_journal_effects(
    writes: DataFrame,
    removals: DataFrame,
    table: str,
    batch_by: Sequence[str] = (),
    n_slices: int | None = None,
) -> DataFrame:
    """Run `compute_call_effects` against the current keys in ``table``, without modifying it."""
    journal_keys = _select_journal_keys(writes, removals)
    stored = (
        read_partitions_for_keys(table, journal_keys)
        .select("ein")
        .dropna()
        .intersectAll(journal_keys)
    )
    writes = writes.select(*batch_by, "seq", "ein", "on_conflict")
    return compute_call_effects(stored, writes, removals, batch_by, n_slices)


def charity_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write the journal's version history (SCD Type 2) of each keyed row to ``charity_history``.

    A version is valid from ``from_seq`` (null for a pre-existing row) until ``to_seq``, the call
    that ``replaced`` or ``removed`` it. No-op calls are omitted.
    """
    output_dir = output_dir or new_work_dir(spark, "journal")
    stored = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )
    stored = stored.select("ein", "name", "rating")
    writes = spark.read.parquet(f"{data_dir}/charity_writes.parquet")
    removals = spark.read.parquet(f"{data_dir}/charity_removals.parquet")

    changes = (
        compute_call_effects(
            stored, writes.select("seq", "on_conflict", *stored.columns), removals
        )
        .filter(F.col("ein").isNotNull() & F.col("effect").isin("written", "removed"))
        .select("seq", "is_removal", *stored.columns)
    )
    is_version = ~F.col("is_removal")
    next_is_removal = F.col("following.is_removal")
    history = (
        with_neighbours(
            changes, "ein", ["seq", "is_removal"], weight=is_version.cast("int")
        )
        .filter(is_version)
        .select(
            "ein",
            F.col("running_total").cast("int").alias("version"),
            F.col("seq").alias("from_seq"),
            F.col("following.seq").alias("to_seq"),
            F.when(next_is_removal, "removed")
            .when(~next_is_removal, "replaced")
            .alias("ended_by"),
            "name",
            "rating",
        )
    )
    history.write.parquet(f"{output_dir}/charity_history", mode="overwrite")
    return spark.read.parquet(f"{output_dir}/charity_history")


def compute_call_effects(
    stored: DataFrame,
    writes: DataFrame,
    removals: DataFrame,
    batch_by: Sequence[str] = (),
    n_slices: int | None = None,
) -> DataFrame:
    """Union stored rows and deduplicated calls into an event log, adding each event's ``effect``.

    The effect is ``written``, ``removed``, ``refused``, ``unknown_policy`` or ``none``. Events are
    ordered by ``seq`` and ``is_removal``: stored rows (null ``seq``) come first, and a write
    precedes a removal with the same ``seq``. A null policy defaults to ``REPLACE``. For calls
    applied in successive batches, the ``batch_by`` columns are the leading sort keys.

    No sequential replay is needed. A key always exists after a write, regardless of policy, and
    never after a removal, so the previous event for the key is enough to determine a call's effect.
    `with_neighbours` finds that event, using ``n_slices`` if given.
    """
    ensure_checkpoint_dir(writes.sparkSession)
    events = (
        removals.select(*batch_by, "seq", "ein", F.lit(True).alias("is_removal"))
        .unionByName(writes, allowMissingColumns=True)
        .distinct()
        # Checkpoint because both branches of the can_conflict split read these rows.
        .checkpoint()
        .unionByName(stored, allowMissingColumns=True)
        .fillna({"is_removal": False})
    )

    policy = F.coalesce("on_conflict", F.lit("REPLACE"))
    is_valid_policy = policy.rlike(r"(?i)\A(REPLACE|IGNORE|ABORT)\z")
    is_removal = F.col("is_removal")
    can_conflict = is_valid_policy & F.col("ein").isNotNull()

    key_exists = F.coalesce(~F.col("previous.is_removal"), F.lit(False))
    stateful_effect = (
        F.when(is_removal, F.when(key_exists, "removed").otherwise("none"))
        .when(key_exists & policy.rlike("(?i)IGNORE"), "none")
        .when(key_exists & policy.rlike("(?i)ABORT"), "refused")
        .otherwise("written")
    )
    stateless_effect = (
        F.when(~is_valid_policy, "unknown_policy")
        .when(is_removal, "none")
        .otherwise("written")
    )
    order_by = [*batch_by, "seq", "is_removal"]
    return (
        with_neighbours(events.filter(can_conflict), "ein", order_by, n_slices=n_slices)
        .select(*events.columns, stateful_effect.alias("effect"))
        .unionByName(
            events.filter(~can_conflict).withColumn("effect", stateless_effect)
        )
    )


def _select_journal_keys(writes: DataFrame, removals: DataFrame) -> DataFrame:
    return writes.select("ein").union(removals.select("ein"))
