"""Declared tables of the delivery warehouse: the star schema and the Data Vault.

Each table is described once, as data: column names, Spark types, nullability,
declared string lengths, defaults, the primary key and the foreign keys.  The
schemas drive table creation, conforming of incoming rows, and the audits that
check what Parquet cannot enforce (keys, NOT NULL, string lengths, hash widths).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    name: str
    type: str  # Spark SQL type name
    nullable: bool = False
    max_length: int | None = None  # declared VARCHAR length, audited not enforced
    default: object = None  # value filled in when the column is omitted
    has_default: bool = False


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    name: str
    model: str  # "star" or "vault"
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(c.name, T._parse_datatype_string(c.type), c.nullable)
                for c in self.columns
            ]
        )

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _c(name, type_, length=None, *, null=False, default=None, has_default=False):
    return Col(name, type_, null, length, default, has_default)


def _s(name, length, *, null=False):
    return Col(name, "string", null, length)


def _fk(cols, parent, parent_cols=None):
    cols = (cols,) if isinstance(cols, str) else tuple(cols)
    parent_cols = cols if parent_cols is None else (
        (parent_cols,) if isinstance(parent_cols, str) else tuple(parent_cols)
    )
    return ForeignKey(cols, parent, parent_cols)


# ---------------------------------------------------------------- star schema

_CALENDAR_COLS = (
    _c("date_key", "int"),
    _c("full_date", "date"),
    _c("day_of_week", "tinyint"),
    _s("day_name", 10),
    _c("day_of_month", "tinyint"),
    _c("day_of_year", "smallint"),
    _c("week_of_year", "tinyint"),
    _c("month_number", "tinyint"),
    _s("month_name", 10),
    _c("quarter", "tinyint"),
    _c("year", "smallint"),
    _c("is_weekend", "boolean"),
    _c("is_holiday", "boolean", default=False, has_default=True),
)

DIM_DATE = Table("dim_date", "star", _CALENDAR_COLS, ("date_key",))

DIM_ADDRESS = Table(
    "dim_address",
    "star",
    (
        _c("address_key", "bigint"),
        _s("street_line1", 200),
        _s("street_line2", 200, null=True),
        _s("city", 100),
        _s("state_province", 50),
        _s("postal_code", 20),
        _s("country", 50),
        _c("latitude", "double", null=True),
        _c("longitude", "double", null=True),
        _s("address_type", 20),
        _s("region", 50),
    ),
    ("address_key",),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    "star",
    (
        _c("customer_key", "bigint"),
        _s("customer_id", 20),
        _s("first_name", 50),
        _s("last_name", 50),
        _s("company_name", 100, null=True),
        _s("customer_type", 20),
        _s("email", 100, null=True),
        _s("phone", 20, null=True),
        _c("registration_date", "date"),
        _s("loyalty_tier", 20),
    ),
    ("customer_key",),
)

DIM_CARRIER = Table(
    "dim_carrier",
    "star",
    (
        _c("carrier_key", "int"),
        _s("carrier_code", 10),
        _s("carrier_name", 100),
        _s("carrier_type", 30),
        _s("headquarters", 100),
        _c("fleet_size", "int"),
        _c("rating", "double"),
    ),
    ("carrier_key",),
)

DIM_SERVICE_TYPE = Table(
    "dim_service_type",
    "star",
    (
        _c("service_type_key", "int"),
        _s("service_code", 10),
        _s("service_name", 50),
        _s("delivery_speed", 20),
        _c("max_weight_kg", "double"),
        _c("max_length_cm", "double"),
        _c("tracking_included", "boolean"),
        _c("insurance_included", "boolean"),
        _c("signature_required", "boolean"),
    ),
    ("service_type_key",),
)

DIM_PACKAGE_TYPE = Table(
    "dim_package_type",
    "star",
    (
        _c("package_type_key", "int"),
        _s("package_code", 10),
        _s("package_name", 50),
        _s("category", 20),
        _c("max_weight_kg", "double"),
        _s("max_dimensions_cm", 30),
        _c("is_fragile", "boolean"),
        _c("requires_cooling", "boolean"),
    ),
    ("package_type_key",),
)

DIM_STATUS = Table(
    "dim_status",
    "star",
    (
        _c("status_key", "int"),
        _s("status_code", 10),
        _s("status_name", 50),
        _s("status_category", 30),
        _c("is_terminal", "boolean"),
        _c("display_order", "int"),
    ),
    ("status_key",),
)

FACT_SHIPMENTS = Table(
    "fact_shipments",
    "star",
    (
        _c("shipment_key", "bigint"),
        _s("tracking_number", 30),
        _c("ship_date_key", "int"),
        _c("delivery_date_key", "int", null=True),
        _c("origin_address_key", "bigint"),
        _c("dest_address_key", "bigint"),
        _c("sender_customer_key", "bigint"),
        _c("receiver_customer_key", "bigint"),
        _c("carrier_key", "int"),
        _c("service_type_key", "int"),
        _c("package_type_key", "int"),
        _c("status_key", "int"),
        _c("weight_kg", "double"),
        _c("declared_value_usd", "double", null=True),
        _c("shipping_cost_usd", "double"),
        _c("insurance_cost_usd", "double", default=0.0, has_default=True),
        _c("distance_km", "double"),
        _c("transit_days_planned", "int"),
        _c("transit_days_actual", "int", null=True),
        _c("delivery_attempts", "int", default=1, has_default=True),
        _c("is_return", "boolean", default=False, has_default=True),
        _c("is_damaged", "boolean", default=False, has_default=True),
        _c("is_lost", "boolean", default=False, has_default=True),
    ),
    ("shipment_key",),
    (
        _fk("ship_date_key", "dim_date", "date_key"),
        _fk("delivery_date_key", "dim_date", "date_key"),
        _fk("origin_address_key", "dim_address", "address_key"),
        _fk("dest_address_key", "dim_address", "address_key"),
        _fk("sender_customer_key", "dim_customer", "customer_key"),
        _fk("receiver_customer_key", "dim_customer", "customer_key"),
        _fk("carrier_key", "dim_carrier"),
        _fk("service_type_key", "dim_service_type"),
        _fk("package_type_key", "dim_package_type"),
        _fk("status_key", "dim_status"),
    ),
)

STAR_TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        DIM_DATE,
        DIM_ADDRESS,
        DIM_CUSTOMER,
        DIM_CARRIER,
        DIM_SERVICE_TYPE,
        DIM_PACKAGE_TYPE,
        DIM_STATUS,
        FACT_SHIPMENTS,
    )
}

# ---------------------------------------------------------------- data vault

_LOAD_DTS = _c("load_dts", "timestamp_ntz", has_default=True)
_RECORD_SOURCE = _s("record_source", 100)
_HK = 16  # width in bytes of every MD5 hash key and hash diff


def _hk(name, *, null=False):
    return Col(name, "binary", null, None)


def _hub(name, hk, bk, bk_len):
    return Table(name, "vault", (_hk(hk), _s(bk, bk_len), _LOAD_DTS, _RECORD_SOURCE), (hk,))


def _link(name, hk, participants):
    cols = [_hk(hk)] + [_hk(p) for p, _ in participants] + [_LOAD_DTS, _RECORD_SOURCE]
    fks = tuple(_fk(p, parent, parent_col) for p, (parent, parent_col) in participants)
    return Table(name, "vault", tuple(cols), (hk,), fks)


def _sat(name, parent, parent_hk, payload):
    cols = (
        _hk(parent_hk),
        Col("load_dts", "timestamp_ntz"),
        Col("load_end_dts", "timestamp_ntz", True),
        _RECORD_SOURCE,
        _hk("hash_diff"),
    ) + tuple(payload)
    return Table(name, "vault", cols, (parent_hk, "load_dts"), (_fk(parent_hk, parent),))


REF_STATUS = Table(
    "ref_status",
    "vault",
    (
        _s("status_code", 10),
        _s("status_name", 50),
        _s("status_category", 30),
        _c("is_terminal", "boolean"),
        _c("display_order", "int"),
        _LOAD_DTS,
        _RECORD_SOURCE,
    ),
    ("status_code",),
)

REF_DATE = Table("ref_date", "vault", _CALENDAR_COLS + (_LOAD_DTS, _RECORD_SOURCE), ("date_key",))

HUB_SHIPMENT = _hub("hub_shipment", "hub_shipment_hk", "tracking_number", 30)
HUB_CUSTOMER = _hub("hub_customer", "hub_customer_hk", "customer_id", 20)
HUB_ADDRESS = _hub("hub_address", "hub_address_hk", "address_bk", 270)
HUB_CARRIER = _hub("hub_carrier", "hub_carrier_hk", "carrier_code", 10)
HUB_SERVICE_TYPE = _hub("hub_service_type", "hub_service_type_hk", "service_code", 10)
HUB_PACKAGE_TYPE = _hub("hub_package_type", "hub_package_type_hk", "package_code", 10)

LNK_SHIPMENT = _link(
    "lnk_shipment",
    "lnk_shipment_hk",
    [
        ("hub_shipment_hk", ("hub_shipment", "hub_shipment_hk")),
        ("hub_customer_sender_hk", ("hub_customer", "hub_customer_hk")),
        ("hub_customer_receiver_hk", ("hub_customer", "hub_customer_hk")),
        ("hub_carrier_hk", ("hub_carrier", "hub_carrier_hk")),
        ("hub_service_type_hk", ("hub_service_type", "hub_service_type_hk")),
        ("hub_package_type_hk", ("hub_package_type", "hub_package_type_hk")),
        ("hub_address_origin_hk", ("hub_address", "hub_address_hk")),
        ("hub_address_dest_hk", ("hub_address", "hub_address_hk")),
    ],
)
LNK_CUSTOMER_ADDRESS = _link(
    "lnk_customer_address",
    "lnk_customer_address_hk",
    [
        ("hub_customer_hk", ("hub_customer", "hub_customer_hk")),
        ("hub_address_hk", ("hub_address", "hub_address_hk")),
    ],
)
LNK_CARRIER_SERVICE = _link(
    "lnk_carrier_service",
    "lnk_carrier_service_hk",
    [
        ("hub_carrier_hk", ("hub_carrier", "hub_carrier_hk")),
        ("hub_service_type_hk", ("hub_service_type", "hub_service_type_hk")),
    ],
)
LNK_SHIPMENT_STATUS = Table(
    "lnk_shipment_status",
    "vault",
    (_hk("lnk_shipment_status_hk"), _hk("hub_shipment_hk"), _s("status_code", 10), _LOAD_DTS, _RECORD_SOURCE),
    ("lnk_shipment_status_hk",),
    (_fk("hub_shipment_hk", "hub_shipment"), _fk("status_code", "ref_status")),
)

SAT_SHIPMENT_DETAILS = _sat(
    "sat_shipment_details",
    "hub_shipment",
    "hub_shipment_hk",
    (
        _c("weight_kg", "double"),
        _c("declared_value_usd", "double", null=True),
        _c("distance_km", "double"),
        _c("transit_days_planned", "int"),
        _c("is_return", "boolean"),
        _c("is_damaged", "boolean"),
        _c("is_lost", "boolean"),
    ),
)
SAT_SHIPMENT_FINANCIALS = _sat(
    "sat_shipment_financials",
    "hub_shipment",
    "hub_shipment_hk",
    (_c("shipping_cost_usd", "double"), _c("insurance_cost_usd", "double")),
)
SAT_SHIPMENT_DELIVERY = _sat(
    "sat_shipment_delivery",
    "hub_shipment",
    "hub_shipment_hk",
    (
        _c("ship_date", "date"),
        _c("delivery_date", "date", null=True),
        _c("transit_days_actual", "int", null=True),
        _c("delivery_attempts", "int"),
    ),
)
SAT_CUSTOMER_DETAILS = _sat(
    "sat_customer_details",
    "hub_customer",
    "hub_customer_hk",
    (
        _s("first_name", 50),
        _s("last_name", 50),
        _s("customer_type", 20),
        _s("email", 100, null=True),
        _s("phone", 20, null=True),
    ),
)
SAT_CUSTOMER_BUSINESS = _sat(
    "sat_customer_business",
    "hub_customer",
    "hub_customer_hk",
    (_s("company_name", 100, null=True), _c("registration_date", "date"), _s("loyalty_tier", 20)),
)
SAT_ADDRESS_DETAILS = _sat(
    "sat_address_details",
    "hub_address",
    "hub_address_hk",
    (
        _s("street_line1", 200),
        _s("street_line2", 200, null=True),
        _s("city", 100),
        _s("state_province", 50),
        _s("postal_code", 20),
        _s("country", 50),
        _s("address_type", 20),
        _s("region", 50),
    ),
)
SAT_ADDRESS_GEO = _sat(
    "sat_address_geo",
    "hub_address",
    "hub_address_hk",
    (_c("latitude", "double", null=True), _c("longitude", "double", null=True)),
)
SAT_CARRIER_DETAILS = _sat(
    "sat_carrier_details",
    "hub_carrier",
    "hub_carrier_hk",
    (_s("carrier_name", 100), _s("carrier_type", 30), _s("headquarters", 100)),
)
SAT_CARRIER_OPERATIONS = _sat(
    "sat_carrier_operations",
    "hub_carrier",
    "hub_carrier_hk",
    (_c("fleet_size", "int"), _c("rating", "double")),
)
SAT_SERVICE_TYPE = _sat(
    "sat_service_type",
    "hub_service_type",
    "hub_service_type_hk",
    (
        _s("service_name", 50),
        _s("delivery_speed", 20),
        _c("max_weight_kg", "double"),
        _c("max_length_cm", "double"),
        _c("tracking_included", "boolean"),
        _c("insurance_included", "boolean"),
        _c("signature_required", "boolean"),
    ),
)
SAT_PACKAGE_TYPE = _sat(
    "sat_package_type",
    "hub_package_type",
    "hub_package_type_hk",
    (
        _s("package_name", 50),
        _s("category", 20),
        _c("max_weight_kg", "double"),
        _s("max_dimensions_cm", 30),
        _c("is_fragile", "boolean"),
        _c("requires_cooling", "boolean"),
    ),
)
SAT_SHIPMENT_STATUS_EFF = Table(
    "sat_shipment_status_eff",
    "vault",
    (
        _hk("lnk_shipment_status_hk"),
        Col("load_dts", "timestamp_ntz"),
        Col("load_end_dts", "timestamp_ntz", True),
        _RECORD_SOURCE,
        _hk("hash_diff"),
        _s("status_category", 30),
        _c("is_terminal", "boolean"),
        _c("effective_from", "timestamp_ntz"),
        _c("effective_to", "timestamp_ntz", null=True),
    ),
    ("lnk_shipment_status_hk", "load_dts"),
    (_fk("lnk_shipment_status_hk", "lnk_shipment_status"),),
)

VAULT_TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        REF_STATUS,
        REF_DATE,
        HUB_SHIPMENT,
        HUB_CUSTOMER,
        HUB_ADDRESS,
        HUB_CARRIER,
        HUB_SERVICE_TYPE,
        HUB_PACKAGE_TYPE,
        LNK_SHIPMENT,
        LNK_CUSTOMER_ADDRESS,
        LNK_CARRIER_SERVICE,
        LNK_SHIPMENT_STATUS,
        SAT_SHIPMENT_DETAILS,
        SAT_SHIPMENT_FINANCIALS,
        SAT_SHIPMENT_DELIVERY,
        SAT_CUSTOMER_DETAILS,
        SAT_CUSTOMER_BUSINESS,
        SAT_ADDRESS_DETAILS,
        SAT_ADDRESS_GEO,
        SAT_CARRIER_DETAILS,
        SAT_CARRIER_OPERATIONS,
        SAT_SERVICE_TYPE,
        SAT_PACKAGE_TYPE,
        SAT_SHIPMENT_STATUS_EFF,
    )
}

ALL_TABLES: dict[str, Table] = {**STAR_TABLES, **VAULT_TABLES}

HASH_BYTES = _HK
