"""Test load jobs on real CSV files: stored output, failure recovery and idempotency."""

from __future__ import annotations

import gzip
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from spendwatch.jobs import enrich, load, load_files
from spendwatch.operators import cleaning, quality
from spendwatch.operators.star import StarSchema
from spendwatch.plans import enrichment
from spendwatch.schema import (
    AMOUNT,
    AWARD_ACTIONS,
    AWARD_FIELDS,
    CONTRACTS,
    FLAGS,
    RECORDS,
    REQUIRED_AWARD_FIELDS,
    VENDORS,
    ZSCORE,
)
from spendwatch.sources import award_csv
from spendwatch.sources.store import Store
from tests.support import (
    make_award_action,
    create_table_df,
    rows_of,
    settings,
    write_csv,
    write_table,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def stocked(spark, awkward, tmp_path):
    return Store.open(spark, awkward).branch(tmp_path / "branch")


def collect_store_rows(store):
    return [rows_of(store.read(table)) for table in (VENDORS, CONTRACTS, RECORDS)]


def stop(*_):
    raise InterruptedError


def test_deduplication_keeps_first_valid_action_after_invalid_one(spark):
    actions = [
        make_award_action(1, "K", "0.995"),
        make_award_action(3, "K", "7"),
        make_award_action(2, "K", "5"),
        make_award_action(4, None),
    ]
    raw_df = create_table_df(spark, AWARD_ACTIONS, actions)
    assert rows_of(cleaning.clean_actions(raw_df), "row_seq", AMOUNT) == [(2, 5)]
    assert rows_of(
        cleaning.rejected_actions(raw_df), "row_seq", "reason", "kept_row_seq"
    ) == [
        (1, "below_minimum", None),
        (3, "duplicate_award", 2),
        (4, "missing_key", None),
    ]


def test_chunk_numbering_counts_invalid_rows_and_resets_per_file(spark):
    keys = {10: "K", 20: None, 35: "K", 36: "K", 90: "K"}
    actions = [
        *(make_award_action(row_seq, key) for row_seq, key in keys.items()),
        make_award_action(15, "K", source_file="b.csv"),
    ]
    chunks_df = cleaning.deduplicate_within_chunks(
        create_table_df(spark, AWARD_ACTIONS, actions), chunk_rows=2
    )
    assert rows_of(
        chunks_df, "source_file", "chunk_no", "row_seq", "valid_actions"
    ) == [
        ("a.csv", 1, 10, 1),
        ("a.csv", 2, 35, 2),
        ("a.csv", 3, 90, 1),
        ("b.csv", 1, 15, 1),
    ]


class TestFullLoad:
    @pytest.fixture
    def files(self, tmp_path):
        valid_actions = [
            make_award_action(n, f"K{n}", str(100 + n)) for n in range(120)
        ]
        first_file = write_csv(
            tmp_path / "z.csv",
            [make_award_action(0, "K0", "9000", recipient_name=" lincoln ")],
        )
        second_file = write_csv(
            tmp_path / "a.csv",
            [*valid_actions, make_award_action(0, "X", "junk")],
            AWARD_FIELDS[::-1],
        )
        return [first_file, tmp_path / "absent.csv", second_file]

    def test_rerun_after_interruption_is_idempotent(
        self, spark, store, files, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(enrich, "inject_vendor_duplicates", stop)
            load.load_full(store, files)
        resumed_store = Store.open(spark, store.folder)
        assert load.load_full(resumed_store, files).first().records == 132
        loaded_rows = collect_store_rows(resumed_store)
        monkeypatch.setattr(award_csv, "read_actions", stop)
        assert load.load_full(resumed_store, files).first()[:4] == (
            "already_loaded",
            0,
            0,
            0,
        )
        assert collect_store_rows(resumed_store) == loaded_rows

    def test_loads_distinct_files_with_same_name_and_size(self, store, tmp_path):
        for month in ("jan", "feb"):
            file = write_csv(
                tmp_path / month / "awards.csv", [make_award_action(0, month)]
            )
            assert load.load_full(store, [file]).first()[:3] == ("loaded", 1, 1)
        assert rows_of(store.read(CONTRACTS), "award_id") == [("feb",), ("jan",)]


class TestSampleLoad:
    def test_allows_missing_optional_columns(self, store, tmp_path):
        names = ["acme llc", "acme llc", "zenith", "y" * 498]
        actions = [
            make_award_action(n, f"K{n}", recipient_name=names[n % 4])
            for n in range(40)
        ]
        file = write_csv(
            tmp_path / "a.csv", actions, (*REQUIRED_AWARD_FIELDS, "naics_code")
        )
        report = load.load_sample_file(store, file, rows=12).first()

        assert (report.rows_read, report.value_outliers, report.vendor_duplicates) == (
            12,
            5,
            4,
        )
        name_variants_df = store.read(VENDORS).filter("recipient_name LIKE 'ZENITH%'")
        assert rows_of(
            name_variants_df, "recipient_name", "recipient_name_raw", "state"
        ) == [(name, "ZENITH", None) for name in ("ZENITH", "ZENITH CO", "ZENITH II")]
        assert (
            Counter(rows_of(store.read(RECORDS), "dataset_source"))[
                "award feed (trial)",
            ]
            == 12
        )
        assert set(rows_of(store.read(CONTRACTS), "award_month", "fiscal_year")) == {
            (None, 2023)
        }

    def test_vendor_frequency_ties_are_broken_by_name(self, spark, store):
        actions = [
            make_award_action(n, name, recipient_name=name)
            for n, name in enumerate("DCBA")
        ]
        load.load_sample(store, create_table_df(spark, AWARD_ACTIONS, actions))
        synthetic_df = (
            store.read(VENDORS)
            .filter("is_synthetic")
            .select("recipient_name_raw")
            .distinct()
        )
        assert rows_of(synthetic_df) == [("A",), ("B",), ("C",)]

    def test_missing_file_or_required_column_raises(self, store, tmp_path):
        with pytest.raises(FileNotFoundError):
            load.load_sample_file(store, tmp_path / "a.csv")
        with pytest.raises(ValueError, match=AMOUNT):
            load.load_sample_file(
                store, write_csv(tmp_path / "a.csv", [], AWARD_FIELDS[:3])
            )


class TestFileByFileLoad:
    REPORT = [
        ("1.csv", "loaded", 4, 2, 2, 2, 1),
        ("2.csv", "failed", 0, 0, 0, 0, 0),
        ("3.csv", "loaded", 0, 0, 0, 0, 0),
        ("4.csv", "loaded", 2, 0, 2, 1, 1),
        ("5.csv", "failed", 0, 0, 0, 0, 0),
        ("6.csv.gz", "failed", 0, 0, 0, 0, 0),
    ]

    @pytest.fixture
    def folder(self, tmp_path):
        folder = tmp_path / "files"
        write_csv(
            folder / "1.csv",
            [make_award_action(0, key) for key in ("A", "B", "A", None)],
        )
        write_csv(folder / "2.csv", [make_award_action(0, "D")], AWARD_FIELDS[:-1])
        write_csv(folder / "3.csv", [])
        duplicate_award = make_award_action(
            0, "A", "400", recipient_name="Zenith", naics_code="999999"
        )
        write_csv(folder / "4.csv", [duplicate_award, make_award_action(0, "C")])
        (folder / "5.csv").touch()
        (folder / "6.csv.gz").write_text("made up for the test, and not compressed")
        return folder

    def test_invalid_files_are_logged_and_skipped(self, store, folder, caplog):
        assert rows_of(load_files.load_files(store, folder)) == self.REPORT
        assert "2.csv: it lacks ['naics_description']" in caplog.text
        assert rows_of(store.read(RECORDS), ZSCORE) == [(-0.5,)] * 3 + [(1.5,)]
        assert rows_of(store.read(VENDORS), "vendor_frequency") == [(1,), (3,)]

    def test_corrupt_files_are_not_partially_loaded(self, store, tmp_path):
        folder = tmp_path / "files"
        large_csv = write_csv(
            tmp_path / "long.csv",
            [make_award_action(n, f"K{n}") for n in range(20_000)],
        )
        write_csv(folder / "a.csv", [make_award_action(0, "A")])
        # Simulate two kinds of corruption: a truncated download and an unmatched quote.
        (folder / "b.csv.gz").write_bytes(
            gzip.compress(large_csv.read_bytes())[:30_000]
        )
        write_csv(
            folder / "c.csv", [make_award_action(0, "A"), make_award_action(0, "C")]
        )
        (folder / "d.csv").write_bytes(large_csv.read_bytes() + b'"')
        assert rows_of(load_files.load_files(store, folder)) == [
            ("a.csv", "loaded", 1, 0, 1, 1, 1),
            ("b.csv.gz", "failed", 0, 0, 0, 0, 0),
            ("c.csv", "loaded", 2, 0, 2, 1, 0),
            ("d.csv", "failed", 0, 0, 0, 0, 0),
        ]
        assert store.read(RECORDS).count() == 3

    def test_restart_preserves_committed_files(self, spark, store, folder, monkeypatch):
        side_effects = iter([load.append_rows, stop])
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(load, "append_rows", lambda *args: next(side_effects)(*args))
            load_files.load_files(store, folder, files_per_change=2)
        resumed_store = Store.open(spark, store.folder)
        assert rows_of(resumed_store.read(load_files.FILE_LEDGER)) == [
            self.REPORT[0],
            self.REPORT[2],
        ]
        assert rows_of(load_files.load_files(resumed_store, folder)) == self.REPORT
        assert resumed_store.read(RECORDS).count() == 4


class TestMerge:
    def test_merging_same_batch_is_idempotent(self, stocked):
        load.merge_delivery(stocked, stocked.read(AWARD_ACTIONS), "october")
        merged_rows = collect_store_rows(stocked)
        load.merge_delivery(stocked, stocked.read(AWARD_ACTIONS), "october")
        assert collect_store_rows(stocked) == merged_rows

    def test_small_delivery_resolves_same_keys_with_prefiltering(
        self, spark, given, tmp_path
    ):
        base_store = Store.open(spark, given)
        small_delivery_df = base_store.read(AWARD_ACTIONS).filter("row_seq <= 100")

        def merge_into_branch(folder):
            store = base_store.branch(folder)
            load.merge_delivery(store, small_delivery_df, "few")
            return rows_of(store.read(RECORDS), "record_id", "vendor_id", "contract_id")

        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
            prefiltered_result = merge_into_branch(tmp_path / "narrowed")
        assert prefiltered_result == merge_into_branch(tmp_path / "whole")

    @pytest.mark.parametrize("threshold", ["-1", "10m"])
    def test_vendor_frequency_handles_missing_names_and_duplicates(
        self, spark, tmp_path, threshold
    ):
        names = {7: "ACME LLC", 3: "ACME LLC", 9: None}
        vendors = [
            {"vendor_id": vendor_id, "recipient_name": name}
            for vendor_id, name in names.items()
        ]
        records = [
            {"record_id": n, "vendor_id": vendor_id}
            for n, vendor_id in enumerate([3, 7, 9, 9, None])
        ]
        synthetic_record = {
            "record_id": 5,
            "vendor_id": 3,
            "is_synthetic_anomaly": True,
        }
        write_table(tmp_path, VENDORS, vendors)
        write_table(tmp_path, RECORDS, [*records, synthetic_record])
        actions = [
            make_award_action(1, "A"),
            make_award_action(2, "B", recipient_name=None),
            make_award_action(3, "C", recipient_name=" "),
            make_award_action(
                5, "E", recipient_name="Zenith", recipient_state_code="tx"
            ),
            make_award_action(4, "D", recipient_name="zenith", source_file="b.csv"),
        ]
        store = Store(spark, tmp_path)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            load.merge_delivery(
                store, create_table_df(spark, AWARD_ACTIONS, actions * 2), "twice"
            )
            load.merge_delivery(
                store, create_table_df(spark, AWARD_ACTIONS, []), "empty"
            )
        columns = (
            "vendor_id",
            "recipient_name",
            "state",
            "row_seq",
            "vendor_frequency",
        )
        assert rows_of(store.read(VENDORS), *columns) == [
            (3, "ACME LLC", None, None, 2),
            (7, "ACME LLC", None, None, 1),
            (9, None, None, None, 2),
            (12, "", None, 3, 1),
            (13, "ZENITH", None, 4, 2),
        ]

    def test_new_ids_do_not_collide_with_orphan_foreign_keys(self, stocked):
        orphans = rows_of(
            quality.find_orphan_keys(StarSchema.read(stocked), stocked.read(FLAGS))
        )
        load.load_delivery(stocked, stocked.read(AWARD_ACTIONS), "october")
        assert (
            rows_of(
                quality.find_orphan_keys(StarSchema.read(stocked), stocked.read(FLAGS))
            )
            == orphans
        )

    @pytest.mark.parametrize(
        ("insert", "table", "key"),
        [
            (load.insert_vendors, VENDORS, "vendor_id"),
            (load.insert_contracts, CONTRACTS, "contract_id"),
        ],
    )
    def test_insert_assigns_ids_above_existing_max_and_is_idempotent(
        self, stocked, insert, table, key
    ):
        before = rows_of(stocked.read(table), key, "load_batch")
        for batch in ("first", "second"):
            insert(stocked, stocked.read(AWARD_ACTIONS), batch)
        after = rows_of(stocked.read(table), key, "load_batch")
        assert after[: len(before)] == before
        assert {batch for _, batch in after[len(before) :]} == {"first"}

    @pytest.mark.parametrize("before", ["empty", "plain", "scored"])
    def test_appended_null_codes_are_scored_but_orphans_are_not(
        self, spark, tmp_path, before
    ):
        orphans = (
            []
            if before == "empty"
            else [{"record_id": 1, "contract_id": 1, AMOUNT: 900}]
        )
        if orphans:
            write_table(tmp_path, RECORDS, orphans)
        store = Store(spark, tmp_path)
        if before == "scored":
            enrich.refresh(store)
        actions = [
            make_award_action(1, "A", naics_code=None),
            make_award_action(2, "B", "300", naics_code="NA"),
        ]
        with store.change() as txn:
            inserts = load.prepare_inserts(
                txn, create_table_df(spark, AWARD_ACTIONS, actions * 2), "twice"
            )
            load.append_rows(txn, inserts)
        enrich.refresh(store)
        unscored = [(900, None)] * len(orphans)
        scores = rows_of(store.read(RECORDS), AMOUNT, ZSCORE)
        assert scores == [(100, -0.7071), (300, 0.7071), *unscored]

    def test_stale_derived_columns_are_recomputed_on_read(self, spark, store):
        load.merge_delivery(
            store,
            create_table_df(spark, AWARD_ACTIONS, [make_award_action(1, "A")]),
            "first",
        )
        with store.change() as txn:
            new_actions_df = create_table_df(
                spark, AWARD_ACTIONS, [make_award_action(1, "B", "300")]
            )
            load.append_rows(txn, load.prepare_inserts(txn, new_actions_df, "second"))
        derived_cols = ("vendor_frequency", ZSCORE)
        assert rows_of(StarSchema.read(store).usable(*derived_cols), *derived_cols) == [
            (2, -0.7071),
            (2, 0.7071),
        ]


class TestInjection:
    def test_multipliers_are_shared_per_draw_and_scale_p99(self, spark, given):
        outliers = enrichment.inject_value_outliers(spark, given).collect()
        assert len({(row.draw, row.multiplier) for row in outliers}) == 10
        assert (
            len({row.multiplier for row in outliers if 0.08 < row.multiplier < 12.5})
            == 10
        )
        for row in outliers:
            assert abs(row.amount - Decimal(3 * row.p99 * row.multiplier)) <= Decimal(
                "0.005"
            )

    def test_preserves_existing_rows_and_derived_columns(self, stocked):
        enrich.refresh(stocked)
        before = collect_store_rows(stocked)
        enrich.inject_anomalies(stocked, "trial")
        after = collect_store_rows(stocked)
        assert [
            rows[: len(old_rows)] for rows, old_rows in zip(after, before)
        ] == before
        assert [len(rows) - len(old_rows) for rows, old_rows in zip(after, before)] == [
            2,
            0,
            42,
        ]
        assert all(len({row[0] for row in rows}) == len(rows) for rows in after)
        star = StarSchema.read(stocked)
        star_without_derived = replace(
            star, records=star.records.drop(*RECORDS.derived)
        )
        assert rows_of(star_without_derived.records_with_zscores()) == after[2]
