"""Queries on SMS messages and the short links they contain."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from threatflow.operators import replay, short_links, sms
from threatflow.plans.blocking import run_sms_blocking
from threatflow.queries.common import RUN_TS, Dataset, build_warehouse_with_signals
from threatflow.sources.inputs import SHORT_LINKS, SMS, VERDICTS


def sms_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the domain-like tokens from every stored message."""
    return sms.extract_sms_domains(Dataset(spark, folder).read(SMS))


def sms_blocking_job(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write and return blocking decisions for the last hour's messages that contain a domain."""
    warehouse = build_warehouse_with_signals(spark, folder, run_ts)
    messages = Dataset(spark, folder).require(SMS, may_be_empty=True)
    run_sms_blocking(messages, warehouse, run_ts)
    return warehouse.sms_blocks.snapshot(run_ts)


def sms_blocking_all_messages(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Rescan every stored message against the current signals, ignoring any www prefix."""
    data = Dataset(spark, folder)
    return sms.rescan_messages(data.read(SMS), data.signals(run_ts))


def sms_blocking_replay(
    spark: SparkSession, folder: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Replay past runs on point-in-time verdicts to show if and when each message was blocked."""
    data = Dataset(spark, folder)
    return replay.sms_blocking_replay(
        data.read(SMS), data.read(VERDICTS), data.assets(), run_ts
    )


def sms_evasive_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find suspicious domains in messages obfuscated with spaces, bracketed dots or homoglyphs."""
    data = Dataset(spark, folder)
    return sms.find_obfuscated_domains(data.read(SMS), data.suspects())


def resolve_short_links(spark: SparkSession, folder: str) -> DataFrame:
    """Follow each short link's full redirect chain, reporting redirect loops and dead links."""
    return short_links.resolve_short_links(Dataset(spark, folder).read(SHORT_LINKS))


def sms_blocking_short_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages with short links, flagged if any link resolves to a suspicious domain."""
    data = Dataset(spark, folder)
    resolved_links = resolve_short_links(spark, folder)
    return short_links.flag_short_link_messages(
        data.read(SMS), resolved_links, data.suspects()
    )


def sms_domain_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report verdict coverage for the domains in messages, including those never assessed."""
    data = Dataset(spark, folder)
    return sms.domain_coverage(data.read(SMS), data.assets())


def sms_lure_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per suspicious domain, the message recipients who visited it within an hour."""
    data = Dataset(spark, folder)
    return sms.lure_funnel(data.read(SMS), data.views(), data.suspects())
