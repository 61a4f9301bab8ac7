"""Declared source tables: raw schemas, code lists and cleaning rules.

Every banking extract arrives as a series of deliveries.  A delivery is a
labelled batch of rows (``delivery``) stamped with the time it landed
(``landed_at``).  The specs below say how each table is cleaned into the
bronze layer; the cleaning operators read them and never hard-code a table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

DELIVERY = "delivery"
LANDED_AT = "landed_at"
LINEAGE_COLUMNS = (DELIVERY, LANDED_AT)

MONEY = T.DecimalType(18, 2)

# Transaction type codes of the bank's ledger and their readable names.
TRANS_TYPE_CODES = {
    "PRIJEM": "credit",
    "VYDAJ": "debit",
    "VYBER": "cash withdrawal",
}

# Ledger operation codes and their readable names.
TRANS_OPERATION_CODES = {
    "VYBER": "cash withdrawal",
    "VKLAD": "cash deposit",
    "PREVOD NA UCET": "transfer out",
    "PREVOD Z UCTU": "transfer in",
    "VYBER KARTOU": "card withdrawal",
}

# Payment purpose codes (ledger and standing orders) and their readable names.
K_SYMBOL_CODES = {
    "UROK": "interest",
    "SLUZBY": "statement fee",
    "SIPO": "household payment",
    "DUCHOD": "pension",
    "POJISTNE": "insurance",
    "UVER": "loan payment",
    "SANKC. UROK": "penalty interest",
}

# Account statement frequency codes and their readable names.
FREQUENCY_CODES = {
    "POPLATEK MESICNE": "monthly",
    "POPLATEK TYDNE": "weekly",
    "POPLATEK PO OBRATU": "per-transaction",
}

# Coded district headers and the names bronze gives them.
DISTRICT_COLUMN_NAMES = {
    "A1": "district_id",
    "A2": "district_name",
    "A3": "region",
    "A4": "population",
    "A5": "village_count",
    "A6": "small_town_count",
    "A7": "medium_town_count",
    "A8": "large_town_count",
    "A9": "num_cities",
    "A10": "urban_ratio_pct",
    "A11": "avg_salary",
    "A12": "unemployment_rate_95",
    "A13": "unemployment_rate_96",
    "A14": "entrepreneurs_per_1k",
    "A15": "crimes_95",
    "A16": "crimes_96",
    "A17": "avg_salary_98",
}

# Owner age buckets: right-closed edges, the lowest edge included, and labels.
AGE_BUCKET_EDGES = (0, 18, 30, 45, 60, 1000)
AGE_BUCKET_LABELS = ("<18", "18-30", "31-45", "46-60", "60+")

# Loan statuses that count as a loan in good standing.
GOOD_LOAN_STATUSES = ("A", "C")

# Date the account age is measured to, and the filler for a missing date.
AS_OF_DATE = "1998-12-31"
MISSING_DATE = "1900-01-01"
BLANK_TEXT_FILLER = "none"


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, S, D = T.LongType(), T.StringType(), T.DoubleType()


@dataclass(frozen=True)
class TableSpec:
    """How one source table is landed and cleaned.

    ``raw_schema`` lists the delivered columns (without lineage).  The rules
    run in this order on each delivery: ``hooks``, ``date_fields``,
    ``translations``, ``renames``, ``numeric``, ``money``, then blank filling;
    ``bronze_columns`` is the cleaned column order.
    """

    name: str
    key: str
    raw_schema: T.StructType
    bronze_columns: tuple[str, ...]
    date_fields: tuple[str, ...] = ()
    # Rows are dealt to tasks by these columns to find repeats; by all columns if there are none.
    dealt_by: tuple[str, ...] = ()
    translations: tuple[tuple[str, dict[str, str]], ...] = ()
    renames: dict[str, str] = field(default_factory=dict)
    numeric: tuple[tuple[str, T.DataType], ...] = ()
    money: tuple[str, ...] = ()
    hooks: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(self.raw_schema.fieldNames())


def _client_hooks() -> tuple[Callable[[DataFrame], DataFrame], ...]:
    from ledgerlake.functions.identity import with_birth_number_decoded

    return (with_birth_number_decoded,)


DISTRICT = TableSpec(
    name="district",
    key="district_id",
    raw_schema=_schema(
        ("A1", L), ("A2", S), ("A3", S), ("A4", L), ("A5", L), ("A6", L), ("A7", L),
        ("A8", L), ("A9", L), ("A10", D), ("A11", L), ("A12", S), ("A13", D),
        ("A14", L), ("A15", S), ("A16", L), ("A17", L),
    ),
    bronze_columns=tuple(DISTRICT_COLUMN_NAMES.values()),
    renames=DISTRICT_COLUMN_NAMES,
    numeric=(("unemployment_rate_95", D), ("crimes_95", L)),
)

ACCOUNT = TableSpec(
    name="bank_account",
    key="account_id",
    raw_schema=_schema(("account_id", L), ("district_id", L), ("frequency", S), ("date", S)),
    bronze_columns=("account_id", "district_id", "frequency", "date"),
    date_fields=("date",),
    translations=(("frequency", FREQUENCY_CODES),),
)

CLIENT = TableSpec(
    name="bank_client",
    key="client_id",
    raw_schema=_schema(("client_id", L), ("birth_number", S), ("district_id", L)),
    bronze_columns=("client_id", "birth_number", "district_id", "gender", "birth_date"),
    hooks=_client_hooks(),
)

DISP = TableSpec(
    name="disp",
    key="disp_id",
    raw_schema=_schema(("disp_id", L), ("client_id", L), ("account_id", L), ("type", S)),
    bronze_columns=("disp_id", "client_id", "account_id", "type"),
)

CARD = TableSpec(
    name="card",
    key="card_id",
    raw_schema=_schema(("card_id", L), ("disp_id", L), ("type", S), ("issued", S)),
    bronze_columns=("card_id", "disp_id", "type", "issued"),
    date_fields=("issued",),
)

LOAN = TableSpec(
    name="loan",
    key="loan_id",
    raw_schema=_schema(
        ("loan_id", L), ("account_id", L), ("date", S), ("amount", D),
        ("duration", L), ("payments", D), ("status", S),
    ),
    bronze_columns=("loan_id", "account_id", "date", "amount", "duration", "payments", "status"),
    date_fields=("date",),
    money=("amount", "payments"),
)

STANDING_ORDER = TableSpec(
    name="standing_order",
    key="order_id",
    raw_schema=_schema(
        ("order_id", L), ("account_id", L), ("bank_to", S), ("account_to", L),
        ("amount", D), ("k_symbol", S),
    ),
    bronze_columns=("order_id", "account_id", "bank_to", "account_to", "amount", "k_symbol"),
    translations=(("k_symbol", K_SYMBOL_CODES),),
    money=("amount",),
)

TRANS = TableSpec(
    name="trans",
    key="trans_id",
    raw_schema=_schema(
        ("trans_id", L), ("account_id", L), ("date", S), ("type", S), ("operation", S),
        ("amount", D), ("balance", D), ("k_symbol", S), ("bank", S), ("account", L),
    ),
    bronze_columns=(
        "trans_id", "account_id", "date", "type", "operation", "amount", "balance",
        "k_symbol", "bank", "account",
    ),
    dealt_by=("account_id", "date"),
    date_fields=("date",),
    translations=(
        ("k_symbol", K_SYMBOL_CODES),
        ("type", TRANS_TYPE_CODES),
        ("operation", TRANS_OPERATION_CODES),
    ),
    money=("amount", "balance"),
)

# All source tables, in the order the layers are built.
TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (DISTRICT, ACCOUNT, CLIENT, DISP, CARD, LOAN, STANDING_ORDER, TRANS)
}


def spec(name: str) -> TableSpec:
    try:
        return TABLES[name]
    except KeyError:
        raise KeyError(f"unknown source table {name!r}; known: {sorted(TABLES)}") from None
