"""Feed definitions and parsers that convert the network operator's text files into typed rows.

Lines are split manually rather than by the CSV reader: fields are never quoted, empty strings must not be
converted to null, and malformed lines must be preserved verbatim.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.functions import parsing
from mallscope.sources import tables
from mallscope.sources.files import Location
from mallscope.sources.tables import Table

LINE_SCHEMA = "value string"
BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class FieldType:
    """A field parser and an optional predicate that rejects a line based on the field's raw text and parsed value."""

    read: Callable[[Column], Column]
    rejects: Callable[[Column, Column], Column] | None = None


def _is_unparseable(_: Column, value: Column) -> Column:
    return value.isNull()


def _is_nonempty_unparseable(text: Column, value: Column) -> Column:
    return value.isNull() & (text != "")


def _parse_int(text: Column) -> Column:
    return parsing.integer(text, "int")


TEXT = FieldType(lambda text: text)
NAME = FieldType(lambda text: text, lambda text, _: text == "")
DAY = FieldType(
    lambda text: F.when(parsing.parse_compact_date(text).isNotNull(), text),
    _is_unparseable,
)
MONTH = FieldType(
    lambda text: F.when(parsing.parse_compact_month(text).isNotNull(), text),
    _is_unparseable,
)
BIGINT = FieldType(parsing.integer, _is_unparseable)
INT = FieldType(_parse_int, _is_unparseable)
INT_OR_EMPTY = FieldType(_parse_int, _is_nonempty_unparseable)
DEGREES = FieldType(lambda text: parsing.plain_decimal(F.trim(text)), _is_unparseable)
INT_OR_NULL = FieldType(_parse_int)
DECIMAL_OR_NULL = FieldType(parsing.plain_decimal)
DATE_OR_NULL = FieldType(parsing.iso_date)

_FIELD_TYPES_BY_SQL_TYPE = {
    "string": TEXT,
    "bigint": BIGINT,
    "int": INT,
    "double": DEGREES,
    "date": DATE_OR_NULL,
}
_PERIOD_TYPES = {"part_date": DAY, "part_month": MONTH}


@dataclass(frozen=True)
class Feed:
    """An input file format: its fields in file order and its target table.

    ``arrange`` optionally normalizes the tokens of a split line so they map one-to-one to the fields.
    """

    name: str
    table: Table
    fields: Mapping[str, FieldType]
    separator: str = "|"
    arrange: Callable[[Column], Column] | None = None

    @property
    def period_field(self) -> str | None:
        """The name of the field holding the record's day or month, or None if there is no such field."""
        return next(
            (
                name
                for name, field_type in self.fields.items()
                if field_type in (DAY, MONTH)
            ),
            None,
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add the typed fields and a ``problem`` column that is null for valid lines. Supports streaming DataFrames."""
        df = _add_columns_with_pushdown_barrier(
            lines_df, {"pieces": F.split("line", f"\\{self.separator}")}
        )
        if self.arrange:
            df = _add_columns_with_pushdown_barrier(
                df, {"arranged": self.arrange(F.col("pieces"))}
            )
        pieces = F.col("arranged" if self.arrange else "pieces")
        raw_fields = {
            name: F.get(pieces, position) for position, name in enumerate(self.fields)
        }
        df = _add_columns_with_pushdown_barrier(
            df,
            {
                name: field_type.read(raw_fields[name])
                for name, field_type in self.fields.items()
            },
        )
        validation_errors = [
            F.when(F.size(pieces) != len(self.fields), "wrong number of fields")
        ] + [
            F.when(field_type.rejects(raw_fields[name], F.col(name)), f"bad {name}")
            for name, field_type in self.fields.items()
            if field_type.rejects
        ]
        return df.select(
            *lines_df.columns,
            *self.fields,
            F.coalesce(*validation_errors).alias("problem"),
        )


def _add_columns_with_pushdown_barrier(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns via a generator so predicate pushdown cannot inline their expressions into each filter condition."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def _fields(
    table: Table, field_order: str | None = None, **overrides: FieldType
) -> dict[str, FieldType]:
    """Map a table's columns to field types, in ``field_order`` if given, otherwise period first, then schema order."""
    names = (
        field_order.split()
        if field_order
        else sorted(table.columns, key=lambda name: name not in _PERIOD_TYPES)
    )
    types_by_name = _PERIOD_TYPES | overrides
    return {
        name: types_by_name.get(name) or _FIELD_TYPES_BY_SQL_TYPE[table.types[name]]
        for name in names
    }


def _rejoin_address(pieces: Column) -> Column:
    """Rebuild the address, which may contain the separator, from the tokens between the leading and trailing fields."""
    num_leading, num_trailing = 5, 7
    num_address_tokens = F.size(pieces) - num_leading - num_trailing
    address = F.array(
        F.array_join(F.slice(pieces, num_leading + 1, num_address_tokens), "/")
    )
    repaired = F.concat(
        F.slice(pieces, 1, num_leading),
        address,
        F.slice(pieces, -num_trailing, num_trailing),
    )
    return F.when(num_address_tokens >= 1, repaired).otherwise(pieces)


def _trim_first_four_fields(pieces: Column) -> Column:
    return F.transform(
        F.slice(pieces, 1, 4), lambda token: F.btrim(token, F.lit(" \t"))
    )


def _select_cell_fields(pieces: Column) -> Column:
    """Select city, longitude, latitude and cell id from a cell register line by 1-based position."""
    positions = (8, 13, 14, 15)
    selected_fields = F.array(
        *(F.element_at(pieces, position) for position in positions)
    )
    return F.when(F.size(pieces) >= max(positions), selected_fields).otherwise(
        F.array()
    )


def _drop_byte_order_mark(pieces: Column) -> Column:
    first_field = F.regexp_replace(F.get(pieces, 0), rf"\A{BYTE_ORDER_MARK}", "")
    return F.concat(F.array(first_field), F.slice(pieces, 2, F.size(pieces)))


TRACE = Feed("trace", tables.SIGNAL_TRACE, _fields(tables.SIGNAL_TRACE))
VOICE_DAILY = Feed(
    "voice_daily",
    tables.VOICE_DAILY,
    _fields(
        tables.VOICE_DAILY,
        "part_date call_period serv_no lac ci bs_id total_call_dur calling_dur called_dur call_cnt "
        "calling_cnt called_cnt toll_call_cnt one_min_calling_cnt local_call_cnt roam_call_cnt",
    ),
)
VOICE_MONTHLY = Feed(
    "voice_monthly", tables.VOICE_BY_CELL, _fields(tables.VOICE_BY_CELL)
)
CALL_PAIRS = Feed("call_pairs", tables.CALL_PAIRS, _fields(tables.CALL_PAIRS))
SUBSCRIBER = Feed(
    "subscriber", tables.SUBSCRIBER, _fields(tables.SUBSCRIBER, cust_age=INT_OR_EMPTY)
)
CUSTOMER = Feed(
    "customer",
    tables.CUSTOMER_BASE,
    _fields(tables.CUSTOMER_BASE, age=INT_OR_EMPTY),
    arrange=_rejoin_address,
)
FAMILY = Feed("family", tables.FAMILY_MEMBERS, _fields(tables.FAMILY_MEMBERS))
SMS_SETTLEMENT = Feed(
    "sms_settlement", tables.SMS_SETTLEMENT, _fields(tables.SMS_SETTLEMENT)
)
APP_FLOW = Feed(
    "app_flow",
    tables.APP_FLOW,
    _fields(
        tables.APP_FLOW,
        "userid flow appid appname lon lat hour part_date",
        flow=INT_OR_NULL,
        lon=DECIMAL_OR_NULL,
        lat=DECIMAL_OR_NULL,
    ),
)
RESIDENCE = Feed(
    "residence",
    tables.RESIDENCE,
    _fields(tables.RESIDENCE),
    arrange=_trim_first_four_fields,
)
CELL_REGISTER = Feed(
    "cell_register",
    tables.CELL_INFO,
    _fields(tables.CELL_INFO, "city lng lat baseid", baseid=NAME),
    separator=",",
    arrange=_select_cell_fields,
)
MALL_LIST = Feed(
    "mall_list", tables.MALL_LIST, _fields(tables.MALL_LIST), separator=","
)
MALL_CELLS = Feed(
    "mall_cells",
    tables.MALL_CELL_INFO,
    _fields(tables.MALL_CELL_INFO, "baseid lng lat", baseid=NAME),
    separator=",",
    arrange=_drop_byte_order_mark,
)

# Feeds whose records include their day or month partition value.
DATED_FEEDS = (
    TRACE,
    VOICE_DAILY,
    VOICE_MONTHLY,
    CALL_PAIRS,
    SUBSCRIBER,
    CUSTOMER,
    FAMILY,
    SMS_SETTLEMENT,
    APP_FLOW,
)
FEEDS_BY_NAME = {
    feed.name: feed
    for feed in (*DATED_FEEDS, RESIDENCE, CELL_REGISTER, MALL_LIST, MALL_CELLS)
}


def read_files(
    spark: SparkSession, landing_dir: str, file_period: str | None = None
) -> DataFrame:
    """Recursively read the lines of one feed's files from a landing directory.

    ``file_period`` skips files without that day or month in their name, so late-arriving records in them are missed.
    """
    text = (
        spark.read.schema(LINE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .text(landing_dir)
    )
    return _filter_by_file_period(_with_file_names(text, landing_dir), file_period)


def stream_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream lines from files as they arrive in a landing directory, with the same schema as ``read_files``."""
    options = {"recursiveFileLookup": "true", "maxFilesPerTrigger": files_per_batch}
    return _with_file_names(
        spark.readStream.schema(LINE_SCHEMA).options(**options).text(landing_dir),
        landing_dir,
    )


def get_staged_lines(
    staging_df: DataFrame, feed: Feed, file_period: str | None = None
) -> DataFrame:
    """Return one feed's lines from the staging table, for deliveries stored there instead of a landing directory."""
    return _filter_by_file_period(
        staging_df.filter(F.col("feed") == feed.name).select("file_name", "line"),
        file_period,
    )


def _filter_by_file_period(lines_df: DataFrame, period: str | None) -> DataFrame:
    return lines_df.filter(F.col("file_name").contains(period)) if period else lines_df


def _with_file_names(text: DataFrame, landing_dir: str) -> DataFrame:
    relative_path = F.substring_index(
        "_metadata.file_path",
        f"{Location(text.sparkSession, landing_dir).uri_path}/",
        -1,
    )
    file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    return text.select(file_name.alias("file_name"), F.col("value").alias("line"))
