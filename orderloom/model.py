"""The warehouse model: a snowflake schema of 14 dimension and 2 fact tables, plus the run log.

This is the single source of truth for types, lengths, primary keys and foreign keys. Casting,
limit checks, key checks, repairs, DDL and write order are all derived from it.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from orderloom.feed import ORDER_DATE, SHIPPING_DATE


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and, for strings, its maximum length in characters."""

    name: str
    type: str
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that non-null values of ``column`` match a primary key in the ``parent`` table."""

    name: str
    column: str
    parent: str


@dataclass(frozen=True)
class Table:
    """A table definition whose first field is the primary key.

    ``label`` is set for member tables, which assign surrogate keys to the distinct values of that
    feed column. ``appendable`` tables also receive appends or upserts between full loads.
    """

    name: str
    fields: tuple[Field, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    label: str | None = None
    appendable: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def name_column(self) -> str:
        """The column of a member table that holds the label."""
        return self.fields[1].name

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _make_lookup_table(label: str, max_length: int = 50) -> Table:
    fields = (Field(f"{label}_id", "int"), Field(f"{label}_name", "string", max_length))
    return Table(f"dim_{label}", fields, label=label)


def _make_geography_table(level: str, parent: str) -> Table:
    return Table(
        f"dim_{level}",
        (
            Field(f"{level}_id", "int"),
            Field(f"{level}_name", "string", 100),
            Field(f"{parent}_id", "int"),
        ),
        (ForeignKey(f"fk_{level}_{parent}", f"{parent}_id", f"dim_{parent}"),),
        label=f"order_{level}",
    )


MARKET = _make_lookup_table("market", max_length=100)
REGION = _make_geography_table("region", parent="market")
COUNTRY = _make_geography_table("country", parent="region")
STATE = _make_geography_table("state", parent="country")
CITY = _make_geography_table("city", parent="state")
PAYMENT_TYPE = _make_lookup_table("type")
ORDER_STATUS = _make_lookup_table("order_status")
DELIVERY_STATUS = _make_lookup_table("delivery_status")
SHIPPING_MODE = _make_lookup_table("shipping_mode")
SEGMENT = _make_lookup_table("customer_segment")

DEPARTMENT = Table(
    "dim_department",
    (Field("department_id", "int"), Field("department_name", "string", 100)),
)
CATEGORY = Table(
    "dim_category",
    (
        Field("category_id", "int"),
        Field("category_name", "string", 100),
        Field("department_id", "int"),
    ),
    (ForeignKey("fk_category_dept", "department_id", DEPARTMENT.name),),
)
PRODUCT = Table(
    "dim_product",
    (
        Field("product_id", "bigint"),
        Field("category_id", "int"),
        Field("product_name", "string", 255),
        Field("product_price", "double"),
    ),
    (ForeignKey("fk_product_category", "category_id", CATEGORY.name),),
    appendable=True,
)
CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_id", "bigint"),
        Field("customer_fname", "string", 100),
        Field("customer_lname", "string", 100),
        Field("customer_email", "string", 150),
        Field("customer_street", "string", 255),
        Field("customer_zipcode", "string", 20),
        Field("latitude", "double"),
        Field("longitude", "double"),
        Field("customer_segment_id", "int"),
    ),
    (ForeignKey("fk_customer_segment", "customer_segment_id", SEGMENT.name),),
    appendable=True,
)
ORDERS = Table(
    "fact_order",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("city_id", "int"),
        Field(ORDER_DATE, "timestamp_ntz"),
        Field(SHIPPING_DATE, "timestamp_ntz"),
        Field("type_id", "int"),
        Field("order_status_id", "int"),
        Field("delivery_status_id", "int"),
        Field("shipping_mode_id", "int"),
        Field("late_delivery_risk", "boolean"),
    ),
    (
        ForeignKey("fk_order_customer", "customer_id", CUSTOMER.name),
        ForeignKey("fk_order_city", "city_id", CITY.name),
        ForeignKey("fk_order_type", "type_id", PAYMENT_TYPE.name),
        ForeignKey("fk_order_status", "order_status_id", ORDER_STATUS.name),
        ForeignKey("fk_order_delivery", "delivery_status_id", DELIVERY_STATUS.name),
        ForeignKey("fk_order_shipping", "shipping_mode_id", SHIPPING_MODE.name),
    ),
    appendable=True,
)
ITEMS = Table(
    "fact_item_order",
    (
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field("order_item_quantity", "int"),
        Field("sales", "double"),
        Field("order_item_discount_rate", "double"),
        Field("order_item_discount", "double"),
        Field("order_item_total", "double"),
        Field("benefit_per_order", "double"),
        Field("profit_ratio_calc", "double"),
    ),
    (
        ForeignKey("fk_item_order_parent", "order_id", ORDERS.name),
        ForeignKey("fk_item_product", "product_id", PRODUCT.name),
    ),
    appendable=True,
)

# The log's column names are Spanish: run time, load mode, status, rows inserted, error message.
RUN_LOG = Table(
    "audit_logs",
    (
        Field("log_id", "bigint"),
        Field("fecha_ejecucion", "timestamp_ntz"),
        Field("tipo_carga", "string", 20),
        Field("estado", "string", 20),
        Field("filas_insertadas", "bigint"),
        Field("mensaje_error", "string"),
    ),
    appendable=True,
)

GEOGRAPHY_LEVELS = (MARKET, REGION, COUNTRY, STATE, CITY)
ORDER_LOOKUPS = (PAYMENT_TYPE, ORDER_STATUS, DELIVERY_STATUS, SHIPPING_MODE)
ORDER_KEYS = (CITY, *ORDER_LOOKUPS)
LOOKUPS = (MARKET, *ORDER_LOOKUPS, SEGMENT)
MEMBER_TABLES = (*GEOGRAPHY_LEVELS, *ORDER_LOOKUPS, SEGMENT)
FACTS = (ORDERS, ITEMS)

SNOWFLAKE = {
    table.name: table
    for table in (*MEMBER_TABLES, DEPARTMENT, CATEGORY, PRODUCT, CUSTOMER, *FACTS)
}
"""The 16 dimension and fact tables by name, in dependency order (parents first)."""

TABLES = SNOWFLAKE | {RUN_LOG.name: RUN_LOG}

FEED_LIMITS = (
    *(replace(table.fields[1], name=table.label) for table in MEMBER_TABLES),
    *DEPARTMENT.fields,
    *CATEGORY.fields[:2],
    *(field for field in (*PRODUCT.fields, *CUSTOMER.fields) if field.max_length),
)
"""Fields with a length or range limit that feed values can exceed, using the feed's column names."""


def group_by_dependency_level(table_names: Iterable[str]) -> list[list[str]]:
    """Group table names by dependency level, so that a table's ancestors are all in earlier groups."""

    def get_depth(name: str) -> int:
        foreign_keys = TABLES[name].foreign_keys if name in TABLES else ()
        return max((get_depth(fk.parent) + 1 for fk in foreign_keys), default=0)

    names_by_depth: dict[int, list[str]] = {}
    for name in table_names:
        names_by_depth.setdefault(get_depth(name), []).append(name)
    return [names_by_depth[level] for level in sorted(names_by_depth)]
