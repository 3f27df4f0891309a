"""Card spending parsed from banks' SMS payment notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mallscope.functions.clock import format_day_label, month_of

# Keywords that identify a debit notification.
PAYMENT_KEYWORDS = ("支付", "支出", "支取", "扣款")
# Short and full bank names. ICBC often omits its signature; Agricultural Bank uses many signature variants.
ICBC_NAMES = ("工行", "工商银行")
AGRICULTURAL_BANK_NAMES = ("农行", "农业银行")

# Matches a bracketed name that ends in the character for "bank".
BANK_SIGNATURE_PATTERN = r"[\[【]([\p{L}\p{N}_]+行)[\]】]"
# Matches digits with optional commas and two decimal places. Matching begins only at the start of a digit
# sequence and never backtracks, so long sequences take linear time and cannot overflow the stack.
AMOUNT_PATTERN = r"(?<![0-9])(?<![0-9],)(?:[0-9],?+)++\.[0-9]{2}"


def extract_bank_name(message: Column) -> Column:
    """Extract the name of the bank that sent a message, or null if none is found."""
    signature = F.regexp_extract(message, BANK_SIGNATURE_PATTERN, 1)
    return (
        F.when(
            signature.contains(AGRICULTURAL_BANK_NAMES[0]), AGRICULTURAL_BANK_NAMES[1]
        )
        .when(signature != "", signature)
        .when(message.contains(ICBC_NAMES[0]), ICBC_NAMES[1])
    )


def extract_amount(message: Column) -> Column:
    """Extract the first monetary amount in a message, or null if none is found."""
    return F.translate(F.regexp_extract(message, AMOUNT_PATTERN, 0), ",", "").try_cast(
        "decimal(18,2)"
    )


def extract_payments(messages: DataFrame) -> DataFrame:
    """Parse payment notifications and deduplicate repeat deliveries. Message text is dropped before the shuffle."""
    text = F.col("msg")
    payment = F.struct(
        extract_bank_name(text).alias("bank"), extract_amount(text).alias("amount")
    )
    # The inline generator stops the optimiser from re-evaluating the regexes in the filter below.
    return (
        messages.filter(text.rlike("|".join(PAYMENT_KEYWORDS)))
        .select("msg_id", "userid", "ts", F.inline(F.array(payment)))
        .filter("bank IS NOT NULL AND amount IS NOT NULL")
        .distinct()
    )


def filter_attributable_payments(payments: DataFrame) -> DataFrame:
    """Keep payments with a non-null user and timestamp, and add the local date as ``part_date``."""
    attributable = payments.filter("userid IS NOT NULL AND ts IS NOT NULL")
    return attributable.withColumn(
        "part_date", format_day_label(F.col("ts").cast("date"))
    )


def aggregate_monthly_spend(payments: DataFrame) -> DataFrame:
    """Compute the payment count, total amount and maximum amount per user, bank and month."""
    return (
        filter_attributable_payments(payments)
        .groupBy("userid", "bank", month_of("part_date").alias("part_month"))
        .agg(
            F.count("*").alias("payment_cnt"),
            F.sum("amount").alias("amount_sum"),
            F.max("amount").alias("amount_max"),
        )
    )


def aggregate_daily_spend(payments: DataFrame) -> DataFrame:
    """Compute the payment count and total amount per user and day."""
    return (
        filter_attributable_payments(payments)
        .groupBy("userid", "part_date")
        .agg(F.count("*").alias("payment_cnt"), F.sum("amount").alias("amount_sum"))
    )
