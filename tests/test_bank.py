from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, groupby, product
from secrets import token_hex

import pytest

from tablewright.jobs.bank import posting, restatement, settlement, statements
from tablewright.operators import serial_ledger
from tablewright.operators.ledger import LedgerError, find_concurrent_overdrafts
from tablewright.sources.output import VersionedOutput
from tests.support import (
    to_multiset,
    random_bank_data,
    make_transfer,
    sorted_valid_transfers,
)


def apply_transfers_sequentially(accounts, transfers):
    balances = {iban: balance for iban, _, balance in accounts}
    outcomes = Counter()
    for _, source, destination, amount, *_ in sorted_valid_transfers(
        accounts, transfers
    ):
        has_funds = balances[source] >= amount
        outcomes[source, has_funds] += 1
        if has_funds:
            balances[source] -= amount
            balances[destination] += amount
    return [
        (iban, balance, outcomes[iban, True], outcomes[iban, False])
        for iban, balance in balances.items()
    ]


def expected_daily_balances(accounts, transfers):
    balances = {iban: balance for iban, _, balance in accounts}
    for day, batch in groupby(
        sorted_valid_transfers(accounts, transfers), key=lambda row: row[4].date()
    ):
        turnover = defaultdict(Counter)
        for _, source, destination, amount, *_ in batch:
            has_funds = balances[source] - turnover[source]["out"] >= amount
            turnover[source].update(out=amount * has_funds, refused=int(not has_funds))
            turnover[destination]["in"] += amount * has_funds
        for iban, totals in turnover.items():
            balances[iban] += totals["in"] - totals["out"]
            yield day, iban, totals["out"], totals["in"], totals["refused"], balances[
                iban
            ]


def test_serial_transfers_match_sequential_reference(
    spark, deliver, output_dir, any_task_size
):
    accounts, transfers = random_bank_data(seed=1, size=120)
    result_df = posting.bank_serial_transfers(
        spark, deliver(accounts=accounts, transfers=transfers), output_dir
    )
    expected = apply_transfers_sequentially(accounts, transfers)
    assert to_multiset(result_df) == to_multiset(expected)

    version = VersionedOutput(spark, output_dir).latest()
    assert to_multiset(version.read("accounts").drop("owner")) == to_multiset(
        row[:2] for row in expected
    )
    assert (
        version.row_count("transfer_outcomes") + version.row_count("transfers_invalid")
        == 120
    )


def test_chained_serial_transfers_fall_back_to_settling_by_period(
    spark, deliver, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(serial_ledger, "MAX_PASSES_BY_ACCOUNT", 2)
    accounts = [(f"{chain}{step}", "Doe", 0) for chain in "XY" for step in range(1, 25)]
    accounts += [("X0", "Doe", 5), ("Y0", "Doe", 4)]
    transfers = [
        make_transfer(2 * step + offset, f"{chain}{step}", f"{chain}{step + 1}", 5)
        for step in range(24)
        for offset, chain in enumerate("XY")
    ]
    result_df = posting.bank_serial_transfers(
        spark, deliver(accounts=accounts, transfers=transfers)
    )
    assert to_multiset(result_df) == to_multiset(
        apply_transfers_sequentially(accounts, transfers)
    )


@pytest.mark.parametrize("seed", [3, 4])
def test_fallback_after_single_pass_matches_sequential_reference(
    spark, deliver, monkeypatch, seed
):
    monkeypatch.setattr(serial_ledger, "MAX_PASSES_BY_ACCOUNT", 1)
    accounts, transfers = random_bank_data(seed, size=400)
    accounts = [
        (iban, owner, 2**31 - 1 if iban in ("A1", "A2") else balance)
        for iban, owner, balance in accounts
    ]
    transfers = [row for row in transfers if (row[3] or 0) < 100]
    result_df = posting.bank_serial_transfers(
        spark, deliver(accounts=accounts, transfers=transfers)
    )
    assert to_multiset(result_df) == to_multiset(
        apply_transfers_sequentially(accounts, transfers)
    )


def test_fallback_replays_only_unsettled_tail_of_transfer_chain(
    spark, deliver, monkeypatch
):
    monkeypatch.setattr(serial_ledger, "MAX_PASSES_BY_ACCOUNT", 3)
    replayed_rows = []
    original_settle = serial_ledger._settle_groups
    monkeypatch.setattr(
        serial_ledger,
        "_settle_groups",
        lambda *args: replayed_rows.extend(args[1].collect()) or original_settle(*args),
    )
    accounts = [
        ("RICH", "Roe", 10_000),
        *((f"{prefix}{i}", "Doe", 0) for prefix in "RS" for i in range(31)),
    ]
    requests = [(f"R{step}", f"R{step + 1}", 5) for step in range(30)]
    requests.insert(20, ("RICH", "R25", 5))
    requests += [
        request
        for i in range(30)
        for request in (("RICH", f"S{i}", 3), *[(f"S{i}", "RICH", 2)] * 2)
    ]
    transfers = [
        make_transfer(transfer_id, *request)
        for transfer_id, request in enumerate(requests)
    ]
    result_df = posting.bank_serial_transfers(
        spark, deliver(accounts=accounts, transfers=transfers)
    )
    assert to_multiset(result_df) == to_multiset(
        apply_transfers_sequentially(accounts, transfers)
    )
    assert sorted(row.transfer_id for row in replayed_rows) == list(range(3, 31))


def test_guarded_batch_credits_cannot_be_spent_in_same_batch(
    spark, deliver, output_dir
):
    requests = [
        (1, "A", "B", 10),
        (2, "A", "B", 10),
        (3, "B", "A", 1),
        (4, "A", "b", 1),
    ]
    transfers = [make_transfer(*request) for request in requests]
    input_dir = deliver(
        accounts=[("A", "Doe", 10), ("B", "Roe", 0)], transfers=transfers
    )
    result_df = posting.bank_guarded_batch(spark, input_dir, output_dir)
    assert to_multiset(result_df) == to_multiset(
        [(1, "accepted", 0), (2, "refused", 0), (3, "refused", 0), (4, "invalid", None)]
    )

    version = VersionedOutput(spark, output_dir).latest()
    assert to_multiset(version.read("accounts")) == to_multiset(
        [("A", "Doe", 0), ("B", "Roe", 10)]
    )
    assert (
        version.row_count("transfers_refused"),
        version.row_count("transfers_invalid"),
    ) == (2, 1)


def test_guarded_batch_sorts_once_and_shuffles_only_published_memos(
    spark, deliver, output_dir, recording
):
    requests = [("A", "B", 1)] * 400 + [("A", "B", 999), ("A", "b", 1)]
    transfers = [
        (*make_transfer(transfer_id, *request)[:-1], token_hex(2_000))
        for transfer_id, request in enumerate(requests)
    ]
    input_dir = deliver(
        accounts=[("A", "Doe", 500), ("B", "Roe", 0)],
        transfers=transfers + transfers[-2:],
    )
    with recording() as metrics:
        posting.bank_guarded_batch(spark, input_dir, output_dir)
    version = VersionedOutput(spark, output_dir).latest()
    assert version.read("transfers_refused").collect() == [(*transfers[-2], 100)]
    assert version.read("transfers_invalid").collect() == transfers[-1:]
    assert (
        metrics.bytes_shuffled < 100_000
        and str(metrics.plans).count("'nodeName': 'Sort'") == 1
    )


def test_total_balance_mismatch_aborts_publish(spark, frame, output_dir):
    output = VersionedOutput(spark, output_dir)
    with pytest.raises(LedgerError), output.drafting() as draft:
        posting.write_balanced(
            draft, 10, frame("iban string, balance bigint", [("A", 11)])
        )
    assert output.latest() is None


def test_settlement_resumes_from_failed_day(spark, deliver, output_dir, monkeypatch):
    accounts, transfers = random_bank_data(seed=2)
    input_dir = deliver(accounts=accounts, transfers=transfers)
    output = VersionedOutput(spark, output_dir)

    def fail_after_writing_second_day(*args, **tables):
        posting.write_balanced(*args, **tables)
        if output.labels():
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(settlement, "write_balanced", fail_after_writing_second_day)
        settlement.bank_daily_settlement(spark, input_dir, output_dir)
    assert output.labels() == ["2024-03-04"]
    first_day_path = output.latest().path("accounts")

    assert to_multiset(
        settlement.bank_daily_settlement(spark, input_dir, output_dir)
    ) == to_multiset(expected_daily_balances(accounts, transfers))
    assert output.edition("2024-03-04").path("accounts") == first_day_path


def test_late_transfers_are_reported_once_without_blocking_settlement(
    spark, deliver, output_dir
):
    accounts = [("A", "Doe", 9), ("B", "Roe", 0)]
    on_time_transfers = [
        make_transfer(1, "A", "B", 1),
        make_transfer(2, "A", "B", 2, 30),
    ]
    input_dir = deliver(accounts=accounts, transfers=on_time_transfers)
    assert (
        settlement.bank_daily_settlement(
            spark, input_dir, output_dir, through=date(2024, 3, 4)
        ).count()
        == 2
    )
    late_transfers = [
        make_transfer(3, "A", "B", 5),
        make_transfer(4, None, "B", 1, -48),
    ]
    deliver(transfers=[*late_transfers, *late_transfers, on_time_transfers[0]])
    for _ in range(2):
        assert to_multiset(
            settlement.bank_daily_settlement(spark, input_dir, output_dir)
        ) == to_multiset(expected_daily_balances(accounts, on_time_transfers))
    late_output = VersionedOutput(spark, f"{output_dir}/late")
    assert to_multiset(late_output.read_across("transfers_late")) == to_multiset(
        late_transfers
    ) and late_output.latest().report == {"late_rows": 2}


def test_posting_and_statements_match_running_totals_of_valid_transfers(spark, deliver):
    accounts, transfers = random_bank_data(seed=5)
    balances = {iban: balance for iban, _, balance in accounts}
    turnover = Counter()
    entries = []
    for (
        transfer_id,
        source,
        destination,
        amount,
        timestamp,
        _,
    ) in sorted_valid_transfers(accounts, transfers):
        for side, iban, signed_amount in (
            ("debit", source, -amount),
            ("credit", destination, amount),
        ):
            balances[iban] += signed_amount
            turnover[iban, side] += amount
            entries.append(
                (
                    transfer_id,
                    side,
                    iban,
                    timestamp,
                    signed_amount,
                    balances[iban],
                    balances[iban] < 0,
                )
            )
    input_dir = deliver(accounts=accounts, transfers=transfers)
    assert to_multiset(statements.account_statements(spark, input_dir)) == to_multiset(
        entries
    )
    assert to_multiset(posting.bank_post_transfers(spark, input_dir)) == to_multiset(
        (iban, turnover[iban, "debit"], turnover[iban, "credit"], balance)
        for iban, balance in balances.items()
    )


def test_second_batch_starts_from_published_balances_without_int32_overflow(
    spark, deliver, output_dir
):
    int32_max = 2**31 - 1
    input_dir = deliver(
        accounts=[("A", "Doe", 0), ("B", "Roe", int32_max)],
        transfers=[make_transfer(1, "A", "B", int32_max)],
    )
    posting.bank_post_transfers(spark, input_dir, output_dir)
    second_batch_df = posting.bank_post_transfers(
        spark, [VersionedOutput(spark, output_dir).latest().folder, input_dir]
    )
    assert to_multiset(
        second_batch_df.select("iban", "closing_balance")
    ) == to_multiset([("A", -2 * int32_max), ("B", 3 * int32_max)])


def test_refused_and_invalid_transfers_keep_their_memos(spark, deliver, output_dir):
    refused_row = (*make_transfer(1, "A", "A", 99)[:-1], "rent")
    invalid_row = (*make_transfer(2, "A", "Z", 1)[:-1], "gift")
    posting.bank_guarded_batch(
        spark,
        deliver(accounts=[("A", "Doe", 1)], transfers=[refused_row, invalid_row] * 2),
        output_dir,
    )
    version = VersionedOutput(spark, output_dir).latest()
    assert version.read("transfers_refused").collect() == [(*refused_row, 1)]
    assert version.read("transfers_invalid").collect() == [invalid_row]


def test_race_audit_counts_only_requests_individually_covered_by_actual_balance(
    spark, deliver
):
    # Each account has an opening balance of 10. Requests are (hour, amount) pairs.
    requests_by_iban = {
        "BESIDE": [(0, 6), (0, 6), (0, 100)],
        "AFTER": [(0, 100), (1, 6), (1, 6)],
        "EIGHT": [(0, 5)] * 8,
        "SPENT": [(0, 7), (1, 2), (1, 2)],
        "COVERED": [(0, 5), (0, 5), (0, 11)],
        "REFILLED": [(1, 6), (1, 6)],
    }
    transfers = [
        make_transfer(10 * account_index + request_index, iban, "SINK", amount, hour)
        for account_index, (iban, requests) in enumerate(requests_by_iban.items())
        for request_index, (hour, amount) in enumerate(requests)
    ]
    transfers += [
        make_transfer(90, "SINK", "REFILLED", 2),
        make_transfer(91, "COVERED", "COVERED", 5),
        transfers[0],
    ]
    input_dir = deliver(
        accounts=[(iban, "Doe", 10) for iban in (*requests_by_iban, "SINK")],
        transfers=transfers,
    )
    races_df = statements.transfer_race_audit(spark, input_dir).select(
        "transfer_id", "balance_before", "requested"
    )
    expected = [
        (0, 10, 12),
        (1, 10, 12),
        (11, 10, 12),
        (12, 10, 12),
        (31, 3, 4),
        (32, 3, 4),
    ]
    assert to_multiset(races_df) == to_multiset(
        [*expected, *((transfer_id, 10, 40) for transfer_id in range(20, 28))]
    )


def expected_restated_balances(accounts, transfers):
    valid_transfers = sorted(sorted_valid_transfers(accounts, transfers))
    value_dates = [row[4].date() for row in valid_transfers]
    journal = list(zip(valid_transfers, value_dates, accumulate(value_dates, max)))
    for close_day, (iban, _, balance) in product(set(value_dates), accounts):
        account_entries = [
            (row[3] * ((row[2] == iban) - (row[1] == iban)), *dates)
            for row, *dates in journal
            if iban in row[1:3]
        ]
        booked_amounts = [
            amount
            for amount, _, booking_date in account_entries
            if booking_date <= close_day
        ]
        value_dated_amounts = [
            amount
            for amount, value_date, _ in account_entries
            if value_date <= close_day
        ]
        yield close_day, iban, balance + sum(booked_amounts), balance + sum(
            value_dated_amounts
        ), len(value_dated_amounts) - len(booked_amounts)


def test_incremental_restatement_is_idempotent_and_preserves_published_versions(
    spark, deliver, output_dir
):
    accounts, random_transfers = random_bank_data(seed=6, size=90)
    hours = [i - 50 * (i % 7 == 6) for i in range(90)]
    transfers = [
        make_transfer(*row[:4], hour) for row, hour in zip(random_transfers, hours)
    ]
    input_dir, output, published_versions = (
        deliver(accounts=accounts),
        VersionedOutput(spark, output_dir),
        {},
    )
    for num_received in (0, 35, 90, 90):
        deliver(transfers=transfers[:num_received])
        expected = list(expected_restated_balances(accounts, transfers[:num_received]))
        assert to_multiset(
            restatement.bank_late_restatement(spark, input_dir, output_dir)
        ) == to_multiset(expected)
        current_versions = {
            label: to_multiset(output.edition(label).read("accounts").drop("owner"))
            for label in output.labels()
        }
        assert published_versions.items() <= current_versions.items()
        published_versions = current_versions
    latest_balances_by_day = {
        output.edition(label).report["close_day"]: balances
        for label, balances in published_versions.items()
    }
    for day, balances in latest_balances_by_day.items():
        assert balances == to_multiset(
            row[1:3] for row in expected if row[0].isoformat() == day
        )
    late_count = sum(
        output.edition(label).report["late_transfers"] for label in published_versions
    )
    assert 0 < late_count == output.read_across("transfers_late").count()
