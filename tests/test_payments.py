"""Tests for exactly-once processing despite invalid payments and crashes. All data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logweir.jobs import publishing, recovery
from logweir.operators import payments
from logweir.sources.incremental import BatchTable
from logweir.sources.topics import ROUTED_RECORD_SCHEMA, read_topics
from logweir.streaming.payments import (
    account_totals_table,
    invalid_payments_table,
    settle_payments,
    split_payments,
)
from tests.helpers import (
    TableSource,
    at,
    crash,
    frame,
    record,
    collect_rows,
    collect_values,
)


def make_payment(offset, cents, account="a", **columns):
    value = f'{{"amount_cents": {cents}}}' if cents else "POISON"
    return record(offset, account, value, topic="payments", **columns)


def marker(offset, marker_type, producer_id):
    return record(
        offset,
        topic="payments",
        marker=marker_type,
        producer_id=producer_id,
        in_txn=True,
    )


PAYMENTS_WITH_POISON_PILL = [
    make_payment(offset, cents) for offset, cents in enumerate([1, 2, None, 3, 4])
]


@pytest.fixture
def stuck(spark):
    return frame(spark, "offset_commits", [("g", "payments", 0, 2, at())])


@pytest.fixture
def inbox(spark, tmp_path):
    return TableSource(spark, tmp_path, "topic_log")


def collect_routed_offsets(spark, path):
    return collect_rows(
        read_topics(spark, path, schema=ROUTED_RECORD_SCHEMA), "log_offset", "topic"
    )


def test_poison_pill_blocks_subsequent_valid_records(spark, stuck):
    backlog_df = payments.compute_poison_pill_backlog(
        payments.validate_payments(
            frame(spark, "topic_log", PAYMENTS_WITH_POISON_PILL)
        ),
        stuck,
    )
    assert collect_rows(backlog_df) == [("g", "payments", 0, 2, "POISON", 0, 2, 0)]


def test_recovery_supports_dry_run_and_is_idempotent(spark, stuck, output):
    log_df = frame(spark, "topic_log", PAYMENTS_WITH_POISON_PILL)
    expected_report = [(0, 2, 2, 1, 5)]
    assert (
        collect_rows(recovery.recover_group(log_df, stuck, output, "g", dry_run=True))
        == expected_report
    )
    assert not Path(output).exists()
    assert (
        collect_rows(recovery.recover_group(log_df, stuck, output, "g"))
        == expected_report
    )
    assert collect_rows(recovery.recover_group(log_df, stuck, output, "g")) == [
        (0, 5, 0, 0, 5)
    ]
    routed_offsets = collect_routed_offsets(spark, f"{output}/records")
    assert routed_offsets == [(2, "payments-dlq"), (3, "payments"), (4, "payments")]


def test_recovery_crash_before_offset_commit_loses_no_records(
    spark, stuck, output, monkeypatch
):
    original_append = BatchTable.append

    def crash_after_writing_records(table, rows, batch_no, partition_by=()):
        original_append(table, rows, batch_no, partition_by)
        if "reason" in rows.columns:
            crash(batch_no)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crash"):
        patch.setattr(BatchTable, "append", crash_after_writing_records)
        recovery.recover_group(
            frame(spark, "topic_log", PAYMENTS_WITH_POISON_PILL), stuck, output, "g"
        )
    extended_log_df = frame(
        spark, "topic_log", [*PAYMENTS_WITH_POISON_PILL, make_payment(5, 5)]
    )
    for _ in range(2):
        recovery.recover_group(extended_log_df, stuck, output, "g")
    assert [
        offset for offset, _ in collect_routed_offsets(spark, f"{output}/records")
    ] == [2, 3, 4, 5]


def test_each_record_is_routed_once_to_payments_or_dlq(spark, inbox, sink):
    inbox.run(
        lambda log_df: split_payments(log_df, sink),
        PAYMENTS_WITH_POISON_PILL[:3],
        PAYMENTS_WITH_POISON_PILL[3:],
        [],
    )
    expected_topics = ["payments", "payments", "payments-dlq", "payments", "payments"]
    assert collect_routed_offsets(spark, sink.output) == list(
        enumerate(expected_topics)
    )


def test_repaired_dead_letters_are_redriven_once(spark, tmp_path, inbox, sink):
    inbox.run(
        lambda log_df: split_payments(log_df, sink),
        [*PAYMENTS_WITH_POISON_PILL, make_payment(5, "'7'")],
    )
    redrive_path = str(tmp_path / "resent")
    repair_expr = "replace(msg_value, chr(39))"
    for _ in range(2):
        unrepaired_df = recovery.redrive(spark, sink.output, redrive_path, repair_expr)
        assert collect_rows(unrepaired_df, "log_offset", "msg_value") == [(2, "POISON")]
        assert collect_rows(read_topics(spark, redrive_path)) == [
            ("payments", "a", '{"amount_cents": 7}')
        ]


def test_batches_are_published_atomically(spark, output):
    rows = [
        make_payment(0, 1),
        make_payment(1, 2, producer_id=1),
        make_payment(2, None, producer_id=1),
    ]
    log_df = frame(spark, "topic_log", rows)
    with pytest.raises(RuntimeError, match="crash"):
        publishing.publish_payment_batches(log_df, output, before_commit=crash)
    assert list(Path(output).glob("_*/records/*.parquet"))
    assert publishing.read_committed_payments(spark, output).isEmpty()

    extended_log_df = frame(
        spark, "topic_log", [*rows, make_payment(3, 4, producer_id=2)]
    )
    for source_df, expected_offsets in (
        (log_df, [0]),
        (log_df, [0]),
        (extended_log_df, [0, 3]),
    ):
        assert collect_rows(publishing.publish_payment_batches(source_df, output)) == [
            (1, 2, 1, "aborted")
        ]
        assert (
            collect_values(
                publishing.read_committed_payments(spark, output), "source_offset"
            )
            == expected_offsets
        )


def test_later_payments_from_same_producer_are_published_or_reported_as_aborted(
    spark, output
):
    rows = [
        make_payment(0, 1),
        make_payment(1, 2),
        make_payment(2, None, producer_id=1),
    ]
    publishing.publish_payment_batches(frame(spark, "topic_log", rows), output)
    rows += [
        make_payment(3, 3),
        make_payment(4, 4, producer_id=1),
        make_payment(0, 5, partition_no=1),
    ]
    aborted_df = publishing.publish_payment_batches(
        frame(spark, "topic_log", rows), output
    )
    assert collect_rows(aborted_df) == [(1, 2, 1, "aborted")]
    committed_df = publishing.read_committed_payments(spark, output)
    assert collect_rows(committed_df, "source_partition", "source_offset") == [
        (0, 0),
        (0, 1),
        (0, 3),
        (1, 0),
    ]


def test_each_correction_is_published_or_rejected_once(
    spark, tmp_path, inbox, sink, both_plans
):
    inbox.run(
        lambda log_df: split_payments(log_df, sink),
        [*PAYMENTS_WITH_POISON_PILL, make_payment(5, None, account="b")],
    )
    valid_payload, revised_payload, invalid_payload = (
        '{"amount_cents": %s}' % cents for cents in (7, 8, 0)
    )
    rows = [
        (1, 0, 2, invalid_payload, at(1)),
        (3, 0, 2, valid_payload, at(2)),
        (4, 0, 2, revised_payload, at(2)),
    ]
    rows += [
        (2, 0, 2, revised_payload, at(3)),
        (5, 0, 1, valid_payload, at(3)),
        (6, 0, 5, None, at(3)),
    ]
    redrive_path = str(tmp_path / "resent")
    for available_rows in (rows[:3], rows, rows):
        corrections_df = frame(spark, "payment_corrections", available_rows)
        assert collect_rows(
            recovery.redrive_corrected(corrections_df, sink.output, redrive_path)
        ) == [
            *[
                (0, 2, "payments", "a", valid_payload, 3),
                (0, 5, "payments-dlq", "b", "POISON", None),
            ]
        ]
    routed_df = read_topics(
        spark, redrive_path, schema=f"{ROUTED_RECORD_SCHEMA}, correction_id bigint"
    )
    assert collect_rows(routed_df, "correction_id", "reason") == [
        *[
            (1, "bad_amount"),
            (2, "already_repaired"),
            (3, None),
            (4, "already_repaired"),
        ],
        *[(5, "no_dead_letter"), (6, "null_value")],
    ]


def test_records_blocked_by_open_transaction_are_buffered_once(
    spark, inbox, sink, both_plans
):
    batches = [
        [make_payment(0, 1, in_txn=True)],
        [make_payment(1, 10, producer_id=1, in_txn=True)],
    ]
    batches += [[marker(2, "COMMIT", 1), make_payment(0, 100, partition_no=1)]]
    inbox.run(lambda log_df: settle_payments(log_df, sink), *batches)
    assert collect_rows(account_totals_table(spark, sink.output).read()) == [
        ("a", 1, 100)
    ]
    inbox.run(lambda log_df: settle_payments(log_df, sink), [marker(3, "COMMIT", None)])
    assert collect_rows(account_totals_table(spark, sink.output).read()) == [
        ("a", 3, 111)
    ]
    assert collect_values(
        spark.read.parquet(f"{sink.checkpoint}/held"), "log_offset"
    ) == [0, 1, 2]


def test_settlement_waits_for_transaction_markers_and_recovers_from_crash(
    spark, inbox, sink
):
    def collect_totals():
        return collect_rows(account_totals_table(spark, sink.output).read())

    pending_payments = [
        make_payment(n, 10**n, producer_id=n, in_txn=True) for n in (1, 2)
    ]
    first_batch = [
        make_payment(0, 1),
        *pending_payments,
        make_payment(3, 1000, account=None),
        make_payment(4, None),
    ]
    inbox.run(lambda log_df: settle_payments(log_df, sink), first_batch)
    assert collect_totals() == [("a", 1, 1)]

    with pytest.raises(StreamingQueryException, match="crash"):
        failing_sink = replace(sink, before_commit=crash)
        inbox.run(
            lambda log_df: settle_payments(log_df, failing_sink),
            [marker(5, "COMMIT", 1)],
        )
    assert collect_totals() == [("a", 2, 11)]

    inbox.run(lambda log_df: settle_payments(log_df, sink), [marker(6, "ABORT", 2)])
    assert collect_totals() == [(None, 1, 1000), ("a", 2, 11)]
    assert collect_values(
        invalid_payments_table(spark, sink.output).read(), "log_offset"
    ) == [4]
