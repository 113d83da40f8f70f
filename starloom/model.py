"""The payments star schema: two feeds, four dimensions and two fact tables.

Every job takes its column lists, limits and table names from these declarations.
"""

from collections.abc import Mapping
from dataclasses import dataclass

KnownCodes = Mapping[str, Mapping[str, int]]

# The fixed id of every currency, gateway and payment method that the business has registered.
KNOWN_CODES: KnownCodes = {
    "currency": {"BRL": 1, "UYP": 2, "ARS": 3},
    "gateway": {
        "SLOPE_PROVIDER": 1,
        "SPREEDLY_PAYU": 2,
        "SPREEDLY_ADYEN": 3,
        "WOMPI": 4,
        "ADYEN": 5,
        "KALA": 6,
        "GOD-PAY": 7,
        "WALLET": 8,
        "PAYMENT": 9,
    },
    "method": {
        "ADJUSTMENT": 1,
        "TRANSFER": 2,
        "TRANSFER_LINK": 3,
        "CREDIT": 4,
        "BONO": 5,
        "CASH": 6,
        "REFUND": 7,
        "SMART_LINK": 8,
        "CREDIT_CARD": 9,
        "BOLETO_BANCARIO": 10,
        "LENDING": 11,
        "ANNULMENT": 12,
    },
}

# Sentinel debit date for chargebacks not yet debited, as a YYYYMMDD integer and as a SQL date.
NOT_DEBITED = 19000101
NOT_DEBITED_DATE = "DATE '1900-01-01'"


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps each `member` to a surrogate `key`; `kind` is the member type."""

    name: str
    key: str
    member: str
    kind: str

    @property
    def schema(self) -> str:
        if self.kind == "date":
            return f"{self.key} bigint, {self.member} date, anio bigint, mes bigint, dia bigint"
        return f"{self.key} bigint, {self.member} string"


TIME = Dimension("tiempo_dim", "id_tiempo", "fecha", "date")
CURRENCY = Dimension("divisa_dim", "id_currency", "currency_code", "currency")
GATEWAY = Dimension("gateway_dim", "id_gateway", "gateway_code", "gateway")
METHOD = Dimension("metodopago_dim", "id_paymentmethod", "payment_method", "method")

CODE_DIMENSIONS = (CURRENCY, GATEWAY, METHOD)
DIMENSIONS = (TIME, *CODE_DIMENSIONS)


@dataclass(frozen=True)
class Field:
    """A positional field in a feed record.

    Attributes:
        max_length: Maximum string length, excluding trailing spaces.
        dimension: The dimension whose surrogate key replaces the value in the fact table.
        member_when: SQL predicate selecting the rows whose value is added to that dimension.
        required: Whether the star schema rejects rows that lack this value.
        zero_is_open: Whether a date of 0 means "pending" and maps to `NOT_DEBITED`.
    """

    name: str
    type: str
    max_length: int | None = None
    dimension: Dimension | None = None
    member_when: str = "true"
    required: bool = False
    zero_is_open: bool = False


@dataclass(frozen=True)
class Feed:
    """A source feed's file layout and the tables it is loaded into.

    Attributes:
        name: The feed name, also its subdirectory in the landing directory.
        fields: The fields in file order; the first is the source id.
        business_date: The column holding the event date.
        not_null: The non-nullable columns of the feed's typed, deduplicated table.
    """

    name: str
    fields: tuple[Field, ...]
    business_date: str
    not_null: tuple[str, ...]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def keys(self) -> list[Field]:
        """The fields that become foreign keys."""
        return [field for field in self.fields if field.dimension]

    @property
    def dates(self) -> list[Field]:
        return [field for field in self.keys if field.dimension == TIME]

    @property
    def codes(self) -> list[Field]:
        return [field for field in self.keys if field.dimension != TIME]

    @property
    def texts(self) -> list[Field]:
        return [field for field in self.fields if field.type == "string"]

    @property
    def staging(self) -> str:
        return f"stg_{self.name}"

    @property
    def processed(self) -> str:
        return f"stg_{self.name}_procesado"

    @property
    def quarantine(self) -> str:
        return f"quarantine_{self.name}"

    @property
    def fact(self) -> str:
        return f"fact_{self.name}"

    @property
    def fact_snapshot(self) -> str:
        return f"fact_{self.name}_procesado"

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def staging_schema(self) -> str:
        """The feed fields, source file metadata and, for invalid rows, the reason and raw line."""
        file_metadata_ddl = (
            "file_name string, stored_name string, arrived_at timestamp_ntz"
        )
        return f"{self.schema}, {file_metadata_ddl}, reason string, line_text string"

    @property
    def star_schema(self) -> str:
        """The feed columns, with a surrogate id and with foreign keys for dates and codes."""
        return ", ".join(
            f"{field.name} {'bigint' if field.dimension else field.type}"
            for field in self.fields
        )

    @property
    def fact_schema(self) -> str:
        """The star schema columns, followed by the lineage columns."""
        lineage_ddl = "source_id bigint, batch_id bigint, file_name string, arrived_at timestamp_ntz"
        return f"{self.star_schema}, {lineage_ddl}"


PAYMENTS = Feed(
    name="payments",
    fields=(
        Field("payment_id", "bigint"),
        Field(
            "currency_code",
            "string",
            3,
            CURRENCY,
            member_when="gateway_code IS NOT NULL",
        ),
        Field(
            "gateway_code",
            "string",
            20,
            GATEWAY,
            member_when="gateway_code IS NOT NULL",
        ),
        Field(
            "payment_method",
            "string",
            20,
            METHOD,
            member_when="payment_method IS NOT NULL",
        ),
        Field("payment_date", "bigint", dimension=TIME, required=True),
        Field("token_customer", "string", 50),
        Field("is_credit", "string", 1, required=True),
        Field("is_debit", "string", 1, required=True),
        Field("amount", "double"),
    ),
    business_date="payment_date",
    not_null=("currency_code", "is_credit", "is_debit"),
)

CHARGEBACKS = Feed(
    name="chargebacks",
    fields=(
        Field("chargebacks_id", "bigint"),
        Field("payment_date", "bigint", dimension=TIME, required=True),
        Field("notification_date", "bigint", dimension=TIME),
        Field(
            "debit_date",
            "bigint",
            dimension=TIME,
            member_when="debit_date IS NOT NULL",
            zero_is_open=True,
        ),
        Field("currency_code", "string", 3, CURRENCY),
        Field("token_customer", "string", 50),
        Field("amount", "double"),
        Field("is_fraud", "string", 1, required=True),
    ),
    business_date="notification_date",
    not_null=("is_fraud",),
)

FEEDS = (PAYMENTS, CHARGEBACKS)

# Chargebacks carry no payment id, so this composite join key is their only link to payments.
DISPUTE_JOIN_KEYS = ["token_customer", "currency_code", "payment_date", "amount"]

STAR_SCHEMAS = {
    **{dimension.name: dimension.schema for dimension in DIMENSIONS},
    **{feed.fact: feed.fact_schema for feed in FEEDS},
}
PRIMARY_KEYS = {
    **{dimension.name: dimension.key for dimension in DIMENSIONS},
    **{feed.fact: feed.id for feed in FEEDS},
}
