"""Tests for merging members into already populated dimension tables."""

from starloom.functions.rules import get_rejection_reason
from starloom.model import CURRENCY, DIMENSIONS, KNOWN_CODES
from starloom.plans.dimensions import NEW_MEMBERS, extend_dimensions
from starloom.plans.load import import_star
from starloom.quality.constraints import fixed_id_status
from starloom.sources.dataset import Dataset
from tests.compare import to_multiset
from tests.odd_data import write_dataset


def test_dimension_merge_is_idempotent(spark, odd_dir, warehouse):
    dataset = Dataset(spark, odd_dir)
    valid_dfs = {
        feed: df.where(get_rejection_reason(feed).isNull())
        for feed, df in dataset.staged().items()
    }
    with warehouse.transaction() as tx:
        import_star(tx, dataset.star())
    snapshots, extended_dim_counts = [], []
    for _ in range(2):
        with warehouse.transaction() as tx:
            extend_dimensions(tx, valid_dfs, KNOWN_CODES)
        snapshots.append(
            [to_multiset(warehouse.read(dimension.name)) for dimension in DIMENSIONS]
        )
        extended_dim_counts.append(
            len(to_multiset(warehouse.read(NEW_MEMBERS), "dimension"))
        )

    assert snapshots[0] == snapshots[1]
    assert extended_dim_counts == [len(DIMENSIONS), 0]


def test_fixed_id_conflict_is_reported(spark, tmp_path, warehouse, caplog):
    data_dir = write_dataset(
        tmp_path / "data",
        wh_divisa_dim=[(1, "BRL"), (2, "USD")],
        wh_fact_payments=[(1, 2, None, None, None, None, "1", "0", 5.0)],
    )
    star = Dataset(spark, data_dir).star()
    status_df = fixed_id_status(star).where(f"dimension = '{CURRENCY.name}'")
    assert set(to_multiset(status_df, "code", "status", "fact_references")) == {
        ("BRL", "ok", 0),
        ("UYP", "conflict", 1),
        ("ARS", "absent", None),
    }

    with warehouse.transaction() as tx:
        import_star(tx, star, CURRENCY.name)
        extend_dimensions(tx, {}, KNOWN_CODES, [CURRENCY])
    assert sorted(to_multiset(warehouse.read(CURRENCY.name))) == [
        (1, "BRL"),
        (2, "USD"),
        (3, "ARS"),
    ]
    assert "The fixed id of 'UYP' names 'USD'" in caplog.text


def test_known_code_with_different_id_is_not_duplicated(
    spark, tmp_path, warehouse, caplog
):
    members = [(2, "UYP"), (3, "ARS"), (7, "BRL")]
    star = Dataset(
        spark, write_dataset(tmp_path / "data", wh_divisa_dim=members)
    ).star()
    with warehouse.transaction() as tx:
        import_star(tx, star, CURRENCY.name)
        extend_dimensions(tx, {}, KNOWN_CODES, [CURRENCY])
    assert sorted(to_multiset(warehouse.read(CURRENCY.name))) == members
    assert "holds 'BRL', but not under its fixed id 1" in caplog.text
