"""End-to-end CLI tests, from landing folder ingestion to reporting."""

from starloom.cli import main
from tests.compare import to_multiset
from tests.feeds import LATER_PAYMENT_LINES, land_file, land_first_batch
from tests.odd_data import write_dataset


def test_etl_and_report_commands_end_to_end(
    spark, landing, warehouse, tmp_path, capsys
):
    land_first_batch(landing)
    for command in (["extract", str(landing)], ["transform"], ["load"]):
        assert main([*command, warehouse.path]) == 0
    land_file(landing, "payments/p2.csv", LATER_PAYMENT_LINES)
    main(
        [
            "run",
            str(landing),
            warehouse.path,
            "--key-new-codes",
            "--archive",
            f"{tmp_path}/done",
        ]
    )
    main(["compact", warehouse.path])
    main(["report", warehouse.path, "yearly_totals", "--output", f"{tmp_path}/totals"])

    totals = to_multiset(
        spark.read.parquet(f"{tmp_path}/totals"), "currency_code", "payment_count"
    )
    assert set(totals) == {("BRL", 2), ("ARS", 1), ("COP", 1), (None, 2)}
    assert not list(landing.rglob("*.csv"))
    assert main(["check", warehouse.path]) == 0
    main(["sql", warehouse.path, "SELECT max(fecha) FROM tiempo_dim"])
    assert "2022-11-10" in capsys.readouterr().out


def test_counts_primary_key_and_not_null_violations(spark, tmp_path):
    payments = [
        (i, None, None, None, None, "a", "1", None, 1.0) for i in (63, 63, 63, -1, None)
    ]
    data_dir = write_dataset(tmp_path, wh_fact_payments=payments)
    main(
        ["query", data_dir, "check_star_constraints", "--output", f"{tmp_path}/broken"]
    )
    assert set(to_multiset(spark.read.parquet(f"{tmp_path}/broken"))) == {
        ("fact_payments", "payment_id", "primary_key", 3),
        ("fact_payments", "is_debit", "not_null", 5),
    }
