"""Load stage: load staged rows into the dimension and fact tables in one transaction."""

from dataclasses import dataclass, field
from functools import partial

from starloom.model import FEEDS, KNOWN_CODES, STAR_SCHEMAS, KnownCodes
from starloom.plans.dimensions import extend_dimensions
from starloom.plans.facts import append_facts, import_facts, take_fact_ids
from starloom.plans.staging import (
    claim_pending,
    has_pending,
    loadable_rows,
    quarantine_unloadable,
    rotate_staging,
)
from starloom.plans.transform import create_tables
from starloom.quality.constraints import validate_star
from starloom.runtime import map_concurrently, run_concurrently
from starloom.sources.warehouse import Transaction, Warehouse
from starloom.star import Star

LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading staged rows into the fact tables.

    Attributes:
        known_codes: The fixed id of each registered code, by code type.
        key_new_codes: Resolve unregistered codes to their dimension key instead of null.
        verify: Validate all keys and flags in the star schema and commit only if they pass.
    """

    known_codes: KnownCodes = field(default_factory=lambda: KNOWN_CODES)
    key_new_codes: bool = False
    verify: bool = False


DEFAULT_OPTIONS = LoadOptions()


def load(
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
    batch_id: int | None = None,
) -> bool:
    """Load all pending rows and rotate staging. Return False if nothing was pending.

    The load is atomic. Rows stay pending until the commit, so an interrupted load is recovered by
    rerunning it. A `batch_id` that has already been loaded is skipped.
    """
    label = None if batch_id is None else f"loaded:{batch_id}"
    if label and warehouse.has_committed(label):
        return False
    with warehouse.transaction(label) as tx:
        has_pending_rows = has_pending(tx)
        if has_pending_rows:
            load_pending(tx, options, batch_id)
            if options.verify:
                validate_star(Star(tx.read))
            rotate_staging(tx)
            tx.compact_scattered()
    return has_pending_rows


def load_pending(
    tx: Transaction, options: LoadOptions, batch_id: int | None = None
) -> None:
    """Write pending rows to the dimension, fact and quarantine tables without rotating staging.

    New fact rows are tagged with `batch_id`, which defaults to the last batch id plus one.
    """
    create_tables(tx)
    claim_pending(tx)
    if batch_id is None:
        batch_id = tx.counter(LAST_BATCH, 0) + 1
    tx.set_counter(LAST_BATCH, max(batch_id, tx.counter(LAST_BATCH, batch_id)))
    feed_dfs = loadable_rows(tx)
    _, *numbered_dfs = run_concurrently(
        tx.spark,
        partial(extend_dimensions, tx, feed_dfs, options.known_codes),
        *(partial(take_fact_ids, tx, feed, feed_dfs[feed]) for feed in feed_dfs),
    )
    fixed_ids = None if options.key_new_codes else options.known_codes
    run_concurrently(
        tx.spark,
        *(
            partial(append_facts, tx, feed, numbered_df, batch_id, fixed_ids)
            for feed, numbered_df in zip(feed_dfs, numbered_dfs, strict=True)
        ),
    )
    quarantine_unloadable(tx)


def import_star(tx: Transaction, star: Star, *tables: str) -> None:
    """Copy the given star schema tables (all six by default) into the warehouse unchanged."""
    create_tables(tx)
    table_names = tables or tuple(STAR_SCHEMAS)
    if any(tx.locations(name) for name in table_names):
        raise ValueError(
            "A star can be imported only into empty tables, or ids would clash."
        )
    feeds_by_fact = {feed.fact: feed for feed in FEEDS}

    def copy_table(name: str) -> None:
        if name in feeds_by_fact:
            import_facts(tx, feeds_by_fact[name], star.table(name))
        else:
            tx.replace(name, star.table(name))

    map_concurrently(tx.spark, copy_table, table_names)
