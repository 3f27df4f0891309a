"""Schema definitions for all stored tables. Schemas are explicit, never inferred, and writes resolve columns by name."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and partition columns.

    Raw tables are loaded from source data; all others are derived from raw tables. A table with an
    ``upsert_key`` is maintained by a streaming job, which writes new row versions for changed keys.
    Catalog tables with ``bucket_by`` are hash-bucketed on that column.
    """

    name: str
    ddl: str
    partition_by: tuple[str, ...] = ()
    raw: bool = False
    upsert_key: tuple[str, ...] = ()
    bucket_by: str | None = None

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(column.split(" ", 1) for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def as_stored(self) -> Table:
        """The physical table layout. Tables with an ``upsert_key`` are also partitioned by batch ID."""
        return (
            Table(self.name, f"{self.ddl}, batch bigint", (*self.partition_by, "batch"))
            if self.upsert_key
            else self
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) `{name}`"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimiser can prune from joins and unions."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in self.types.items()
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)


def _all(kind: str, column_names: str) -> str:
    return ", ".join(f"{name} {kind}" for name in column_names.split())


BY_DAY = ("part_date",)
BY_WEEK = ("start_date", "end_date")
BY_MONTH = ("part_month",)
_WEEK_DDL = "start_date string, end_date string"

# Raw tables.

SIGNAL_TRACE = Table(
    "signal_trace",
    "iccid1 string, iccid2 string, userid string, baseid string, basein string, startt bigint, "
    "endt bigint, level int, part_date string",
    BY_DAY,
    raw=True,
)
APP_FLOW = Table(
    "app_flow",
    "userid string, flow int, appid string, appname string, lon double, lat double, hour string, "
    "part_date string",
    BY_DAY,
    raw=True,
)
_DAILY_CALL_COUNTERS_DDL = _all(
    "bigint",
    "total_call_dur calling_dur called_dur call_cnt calling_cnt called_cnt one_min_calling_cnt "
    "local_call_cnt toll_call_cnt roam_call_cnt",
)
VOICE_DAILY = Table(
    "voice_daily",
    f"call_period string, serv_no string, lac string, ci string, bs_id string, {_DAILY_CALL_COUNTERS_DDL}, "
    "part_date string",
    BY_DAY,
    raw=True,
)
_MONTHLY_CALL_COUNTERS_DDL = _all(
    "bigint",
    "call_dur calling_dur called_dur call_cnt calling_cnt called_cnt one_min_calling_cnt local_call_cnt "
    "toll_call_cnt roam_call_cnt weekday_call_cnt weekday_calling_cnt weekday_called_cnt weekend_call_cnt "
    "weekend_calling_cnt weekend_called_cnt weekday_call_dur weekend_call_dur weekday_busycall_cnt",
)
VOICE_BY_CELL = Table(
    "voice_by_cell",
    "call_period string, serv_no string, home_region_code string, lac string, ci string, bs_id string, "
    f"{_MONTHLY_CALL_COUNTERS_DDL}, part_month string",
    BY_MONTH,
    raw=True,
)
_PAIR_COUNTERS_DDL = _all(
    "bigint",
    "call_dur calling_dur called_dur call_cnt calling_cnt called_cnt busy_call_cnt idle_call_cnt busy_dur "
    "idle_dur weekday_sum_call_cnt weekday_work_sum_call_cnt weekday_offwork_sum_call_cnt "
    "weekend_sum_call_cnt weekday_sum_call_dur weekend_sum_call_dur call_days",
)
CALL_PAIRS = Table(
    "call_pairs",
    f"serv_no string, opp_serv_no string, opp_type string, opp_region_code string, {_PAIR_COUNTERS_DDL}, "
    "first_call_date string, last_call_date string, part_month string",
    BY_MONTH,
    raw=True,
)
SUBSCRIBER = Table(
    "subscriber",
    "user_id bigint, cust_id bigint, serv_no string, city_code string, county_code string, "
    "cust_name string, cust_gender string, cust_age int, cust_birth_date string, part_month string",
    BY_MONTH,
    raw=True,
)
CUSTOMER_BASE = Table(
    "customer_base",
    "cust_id bigint, cust_name string, city_code string, county_code string, cust_addr string, "
    "unit_name string, birth_month string, nation string, language string, nationality string, "
    "gender string, age int, part_date string",
    BY_DAY,
    raw=True,
)
FAMILY_MEMBERS = Table(
    "family_members",
    "family_id string, city_code string, county_code string, user_id string, serv_no string, "
    "role_type string, offnet_flag string, offnet_date date, comm_flag string, family_create_date date, "
    "family_dismis_date date, part_date string",
    BY_DAY,
    raw=True,
)
SMS_SETTLEMENT = Table(
    "sms_settlement",
    "user_type string, send_serv_no string, home_city_code string, reci_serv_no string, "
    "opp_city_code string, sms_count bigint, part_month string",
    BY_MONTH,
    raw=True,
)
BANK_SMS = Table(
    "bank_sms", "msg_id bigint, userid string, ts timestamp_ntz, msg string", raw=True
)
RESIDENCE = Table(
    "residence", "userid string, lng double, lat double, days int", raw=True
)
RESIDENCE_SUMMARY = Table(
    "residence_summary", "days int, row_cnt bigint, user_cnt bigint", raw=True
)
CELL_INFO = Table(
    "cell_info", "baseid string, lng double, lat double, city string", raw=True
)
MALL_CELL_INFO = Table(
    "mall_cell_info", "mall string, baseid string, lng double, lat double", raw=True
)
_POI_DDL = "store string, labels string, addr string, lng double, lat double, lnum int"
POI = Table("poi", _POI_DDL, raw=True)
MALL_POI = Table("mall_poi", _POI_DDL, raw=True)
MALLS = Table("malls", _POI_DDL, raw=True)
# Ingestion schema for the same table. Jobs read it through MALLS because the last three columns may be missing.
MALL_LIST = Table(
    "malls", f"{_POI_DDL}, label2 string, label3 string, area string", raw=True
)
FEED_LINES = Table(
    "feed_lines", "feed string, file_name string, line_no bigint, line string", raw=True
)
QUARANTINE = Table(
    "quarantine",
    "file_name string, line string, problem string, feed string, delivery string",
    ("feed", "delivery"),
    raw=True,
)
LOAD_RECORD = Table(
    "load_record",
    f"feed string, file_name string, {_all('bigint', 'line_cnt good_cnt bad_cnt table_cnt')}, delivery string",
    ("delivery", "feed"),
    raw=True,
)

# Named point-in-time snapshots of raw table metadata.

INVENTORY = Table(
    "inventory",
    "table_name string, part string, file_version string, row_cnt bigint, row_sum decimal(30,0), inventory string",
    ("inventory",),
)

# Malls and their cells.

MAIN_MALLS = Table("main_malls", f"{_POI_DDL}, area string")
CELL_MALL_MATCH = Table(
    "cell_mall_match",
    "baseid string, lng double, lat double, store string, store_id int, area string, dis double",
)

# Core customers.

MALL_TRACES = Table(
    "mall_traces",
    "userid string, baseid string, startt bigint, endt bigint, level int, part_date string, "
    "part_mall string",
    (*BY_DAY, "part_mall"),
)
_STAY_DDL = (
    "userid string, dura bigint, dura_sum bigint, dura_avg bigint, dura_avg_s bigint, enter string, "
    "leave string, base_conn_cnt bigint, base_uniq_cnt bigint"
)
MALL_DAY_STATS = Table(
    "mall_day_stats",
    f"{_STAY_DDL}, level int, part_date string, part_mall string",
    (*BY_DAY, "part_mall"),
)
VIP_WEEKLY = Table(
    "vip_weekly",
    "userid string, cnt bigint, enter_min string, leave_max string, timespan_avg bigint, "
    "durasum_avg bigint, durasum_sum bigint, base_conn_cnt_avg bigint, base_uniq_cnt_avg bigint, "
    f"level int, {_WEEK_DDL}, part_mall string",
    (*BY_WEEK, "part_mall"),
)
_VISIT_TOTALS_DDL = _all(
    "bigint", "cnt_w cnt_m duration_w duration_m duration_avg_w duration_avg_m"
)
VIP_PORTRAIT = Table(
    "vip_portrait",
    f"userid string, {_VISIT_TOTALS_DDL}, loyalty_cur double, loyalty double, {_WEEK_DDL}",
    BY_WEEK,
)

# Prospects.

TARGET_TRACES = Table(
    "target_traces",
    "userid string, dura_sec bigint, mall string, area string, startt bigint, endt bigint, level int, "
    "part_date string",
    BY_DAY,
)
TARGET_VISITS = Table(
    "target_visits",
    "userid string, mall string, timespan bigint, dura_sum_min bigint, dura_avg_min bigint, "
    "dura_avg_sec bigint, enter string, leave string, area string, level int, part_date string",
    BY_DAY,
)
VISIT_BLACKLIST = Table(
    "visit_blacklist",
    f"userid string, mall string, visit_cnt bigint, min_date string, {_WEEK_DDL}",
    BY_WEEK,
)
_AREA_COUNTS_DDL = _all("bigint", "area_center_cnt area_songbei_cnt area_shida_cnt")
VISIT_DAILY = Table(
    "visit_daily",
    "userid string, start_time string, end_time string, timespan_total bigint, timespan_avg bigint, "
    f"dura_sum_sum bigint, dura_sum_avg bigint, mall_cnt bigint, mall_list array<string>, {_AREA_COUNTS_DDL}, "
    "level int, part_date string",
    BY_DAY,
)
VISIT_WEEKLY = Table(
    "visit_weekly",
    "userid string, visit_cnt bigint, start_min string, end_max string, timespan_day_avg bigint, "
    "timespan_mall_avg bigint, dura_day_avg bigint, dura_mall_avg bigint, mall_cnt bigint, "
    f"mall_list map<string,bigint>, {_AREA_COUNTS_DDL}, {_WEEK_DDL}",
    BY_WEEK,
    bucket_by="userid",
)
CONNECTION_COUNTS = Table(
    "connection_counts",
    "userid string, act_d bigint, source_version string, part_date string",
    BY_DAY,
)
TARGET_ACTIVITY = Table(
    "target_activity",
    "userid string, act_d bigint, act_w double, act_m double, part_date string, part_dtype string",
    (*BY_DAY, "part_dtype"),
)
TARGET_PORTRAIT = Table(
    "target_portrait",
    f"userid string, {_VISIT_TOTALS_DDL}, act_weekday double, act_weekend double, act_w double, act_m double, "
    f"{_WEEK_DDL}",
    BY_WEEK,
    bucket_by="userid",
)

# Apps and shopping intention.

APP_USAGE_HOURLY = Table(
    "app_usage_hourly",
    "userid string, appid string, appname string, hour int, flow bigint, part_type string, part_date string",
    ("part_type", *BY_DAY),
)
APP_USAGE_DAILY = Table(
    "app_usage_daily",
    "userid string, appid string, appname string, flow bigint, part_type string, part_date string",
    ("part_type", *BY_DAY),
)
APP_ACTIVE_HOUR = Table(
    "app_active_hour",
    f"userid string, hour int, flow bigint, part_type string, {_WEEK_DDL}",
    ("part_type", *BY_WEEK),
)
APP_PREFERENCE_PORTRAIT = Table(
    "app_preference_portrait",
    "userid string, shop_score double, pay_score double, fin_score double, shop_incr double, "
    "pay_incr double, fin_incr double, act_hour int, part_type string, part_date string",
    ("part_type", *BY_DAY),
)
INTENTION_PORTRAIT = Table(
    "intention_portrait",
    "userid string, visit_cnt bigint, visit_avg bigint, visit_incr double, act_incr double, "
    f"shop_score double, shop_incr double, act_hour int, part_type string, {_WEEK_DDL}",
    ("part_type", *BY_WEEK),
    bucket_by="userid",
)

# Calls.

VOICE_STATS = Table(
    "voice_stats",
    "userid string, loc_cnt bigint, calling_avg bigint, called_avg bigint, calling_cnt bigint, "
    "called_cnt bigint, calling_univ double, one_min_calling_cnt bigint, local_call_cnt bigint, "
    "toll_call_cnt bigint, roam_call_cnt bigint, part_month string, part_valid boolean",
    (*BY_MONTH, "part_valid"),
)
CALL_CIRCLE = Table(
    "call_circle",
    "userid string, opp_userid string, calling_dur bigint, calling_cnt bigint, called_dur bigint, "
    "called_cnt bigint, busy_dur bigint, busy_cnt bigint, idle_dur bigint, idle_cnt bigint, "
    "call_days bigint, call_days_span bigint, call_dens double, part_month string",
    BY_MONTH,
)
SOCIAL_PAGERANK = Table(
    "social_pagerank",
    "userid string, score double, rank bigint, in_d bigint, out_d bigint, part_month string",
    BY_MONTH,
)
SOCIAL_DISTANCE = Table(
    "social_distance",
    "userid string, opp_userid string, score_r bigint, call_score double, calling_avg_r bigint, "
    "calling_cnt_r bigint, calling_days_r bigint, called_avg_r bigint, called_cnt_r bigint, "
    "called_days_r bigint, part_month string",
    BY_MONTH,
)
SOCIAL_USER_PORTRAIT = Table(
    "social_user_portrait",
    "userid string, score_dur double, score_cnt double, score_pr double, rank_l bigint, rank_g bigint, "
    "part_type string, part_month string",
    ("part_type", *BY_MONTH),
)
SOCIAL_MUTUAL_PORTRAIT = Table(
    "social_mutual_portrait",
    "userid string, opp_userid string, rank_avg bigint, rank_cnt bigint, rank_dis bigint, "
    "score_dis double, part_type string, part_month string",
    ("part_type", *BY_MONTH),
)
CALL_COMMUNITIES = Table(
    "call_communities",
    "userid string, community string, member_cnt bigint, core_cnt bigint, tie_cnt bigint, is_core boolean, "
    "part_month string",
    BY_MONTH,
)
SHOPPING_COMPANIONS = Table(
    "shopping_companions",
    "userid string, opp_userid string, mall string, visit_cnt bigint, together_sec bigint, last_date string, "
    "part_month string",
    BY_MONTH,
)

# Personal details.

_DEMOGRAPHICS_DDL = (
    "gender string, age int, birth_date string, nation string, language string"
)
BASIC_INFO = Table(
    "basic_info",
    f"userid string, user_id bigint, cust_id bigint, {_DEMOGRAPHICS_DDL}, part_month string",
    BY_MONTH,
    bucket_by="userid",
)
BASIC_INFO_COHORT = Table(
    "basic_info_cohort",
    f"userid string, {_DEMOGRAPHICS_DDL}, part_type string, part_month string",
    ("part_type", *BY_MONTH),
)
RESIDENCE_COHORT = Table(
    "residence_cohort",
    "userid string, lng double, lat double, days int, part_type string, part_month string",
    ("part_type", *BY_MONTH),
)
INFERRED_RESIDENCE = Table("inferred_residence", f"{RESIDENCE.ddl}, night_cnt int")
FAMILY_PROSPECTS = Table(
    "family_prospects",
    f"userid string, core_cnt bigint, loyalty_max double, visit_cnt bigint, {_WEEK_DDL}",
    BY_WEEK,
)

# Recommendation.

VIP_CLUSTERS = Table(
    "vip_clusters",
    f"userid string, cid int, gender string, age int, loyalty double, {_WEEK_DDL}",
    BY_WEEK,
    bucket_by="userid",
)
CLUSTER_AGE_SIMILARITY = Table(
    "cluster_age_similarity",
    f"cid int, age int, gender string, age_sim double, {_WEEK_DDL}",
    BY_WEEK,
)
CLUSTER_MALL_HISTOGRAM = Table(
    "cluster_mall_histogram", f"cid int, mall string, mcnt bigint, {_WEEK_DDL}", BY_WEEK
)
CLUSTER_HOUR_SIMILARITY = Table(
    "cluster_hour_similarity",
    f"cid int, act_hour int, act_sim double, {_WEEK_DDL}",
    BY_WEEK,
)
CLUSTER_SOCIAL_INTIMACY = Table(
    "cluster_social_intimacy",
    f"userid string, opp_userid string, cid int, social_inti double, {_WEEK_DDL}",
    BY_WEEK,
)
CLUSTER_SHOP_PROFILE = Table(
    "cluster_shop_profile",
    f"cid int, shop_avg double, shop_std double, null_score double, {_WEEK_DDL}",
    BY_WEEK,
)
CLUSTER_ACTIVITY_PROFILE = Table(
    "cluster_activity_profile",
    "cid int, act_weekday_avg double, act_weekday_std double, act_weekend_avg double, "
    f"act_weekend_std double, {_WEEK_DDL}",
    BY_WEEK,
)
_FEATURES_DDL = (
    "cid int, gender int, age_sim double, act_online_sim double, shop_dis double, act_weekday_dis double, "
    "act_weekend_dis double, mall_sim double, social_sim double"
)
FEATURES = Table(
    "features",
    f"userid string, {_FEATURES_DDL}, part_type string, {_WEEK_DDL}",
    ("part_type", *BY_WEEK),
)
RECOMMENDATIONS = Table(
    "recommendations",
    f"userid string, probability double, predict int, {_FEATURES_DDL}, {_WEEK_DDL}",
    BY_WEEK,
)
CAMPAIGN_LIST = Table(
    "campaign_list",
    "userid string, start_date string, cid int, age int, social_sim double, probability double, "
    "campaign_rank bigint, end_date string",
    BY_WEEK,
)

# Tables maintained by streaming jobs.

STREAM_QUARANTINE = Table(
    "stream_quarantine", "file_name string, line string, problem string", raw=True
)
LIVE_MALL_DAY_STATS = Table(
    "live_mall_day_stats",
    f"{_STAY_DDL}, part_date string, part_mall string",
    BY_DAY,
    upsert_key=("userid", "part_mall", "part_date"),
)
LIVE_MALL_FOOTFALL = Table(
    "live_mall_footfall",
    "mall string, area string, event_date string, hour int, conn_cnt bigint, user_cnt bigint, "
    "dura_sec bigint",
    ("event_date",),
    upsert_key=("mall", "area", "hour", "event_date"),
)
LIVE_VISIT_SLOTS = Table(
    "live_visit_slots",
    "userid string, mall string, area string, slot bigint, startt bigint, endt bigint, conn_cnt bigint, "
    "event_date string, batch bigint",
    ("event_date", "batch"),
)
LIVE_VISIT_SESSIONS = Table(
    "live_visit_sessions",
    "userid string, mall string, area string, startt bigint, endt bigint, conn_cnt bigint, event_date string",
    ("event_date",),
    upsert_key=("userid", "mall", "area", "event_date"),
)
LIVE_APP_USAGE = Table(
    "live_app_usage",
    APP_USAGE_HOURLY.ddl,
    BY_DAY,
    upsert_key=("userid", "appid", "appname", "hour", "part_type", "part_date"),
)
LIVE_SMS_SPEND = Table(
    "live_sms_spend",
    "userid string, part_date string, payment_cnt bigint, amount_sum decimal(28,2)",
    BY_DAY,
    upsert_key=("userid", "part_date"),
)

ALL_TABLES = [
    table
    for table in list(globals().values())
    if isinstance(table, Table) and table is not MALL_LIST
]
