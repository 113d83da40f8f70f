"""Hand-written feed files for tests. All payments and customers are synthetic."""

import os
from datetime import UTC, datetime
from pathlib import Path

PAYMENT_LINES = [
    "101;BRL;ADYEN;CREDIT_CARD;20221101;tok_a;1;0;100.50",
    "102;ARS;WOMPI;CASH;20221102;tok_b;0;1;20.00",
    "103;USD;NEW_GATEWAY;PIX;20221102;tok_c;1;0;7.25",
    "104;CLP;;;20221103;tok_d;0;0;1.00",
]
CHARGEBACK_LINES = [
    "201;20221101;20221105;20221110;BRL;tok_a;100.50;1",
    "202;20221102;20221106;0;ARS;tok_b;20.00;0",
]
LATER_PAYMENT_LINES = [
    "105;COP;ADYEN;PIX;20221031;tok_e;1;0;5.00",
    "101;BRL;ADYEN;CREDIT_CARD;20221101;tok_a;1;0;100.50",
]
IMPOSSIBLE_DATE_LINE = "106;BRL;ADYEN;CASH;20220230;tok_f;1;0;1.00"
TRUNCATED_LINE = "107;BRL;ADY"


def land_file(
    landing_dir: Path,
    name: str,
    lines: list[str],
    line_end: str = "\n",
    at: datetime | None = None,
) -> None:
    """Write a feed file atomically by renaming a temporary file once it is complete."""
    temp_path = (landing_dir / name).with_name("draft")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_bytes("".join(line + line_end for line in lines).encode())
    if at is not None:
        os.utime(temp_path, (at.replace(tzinfo=UTC).timestamp(),) * 2)
    temp_path.replace(landing_dir / name)


def land_first_batch(landing_dir: Path) -> None:
    land_file(landing_dir, "payments/p1.csv", PAYMENT_LINES)
    land_file(landing_dir, "chargebacks/c1.csv", CHARGEBACK_LINES)
