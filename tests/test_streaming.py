"""What only shows while a stream runs: early results, late rows, crashes and delivery."""

import json
import logging
from io import BytesIO
from pathlib import Path
from random import Random
from unittest.mock import patch
from urllib.error import HTTPError

import pytest
from pyspark.errors import StreamingQueryException

from quoteloom.operators.cooldown import HOT_KEY_SETTING
from quoteloom.operators.spells import activity_buckets, with_activity_gaps
from quoteloom.schemas import DATE, LONG, MESSAGE, RULE, STORED_BAR, TEXT, record
from quoteloom.session import SHUFFLE_PARTITIONS, session_settings
from quoteloom.settings import BurstSettings
from quoteloom.sources import feed
from quoteloom.sources.tables import AtomicTable, local_frame
from quoteloom.streaming.bursts import BurstJob, ConfirmedBurstJob, EventTimeBurstJob
from quoteloom.streaming.delivery import ChatReceiver, DryRunReceiver
from quoteloom.streaming.indicators import IndicatorJob
from quoteloom.streaming.job import drain, follow, running
from quoteloom.streaming.landing import DeduplicationJob, LateMessageJob, TickLandingJob
from quoteloom.streaming.live_tables import HourlyMoverJob, LatestQuoteJob, LiveBarJob
from quoteloom.streaming.monitoring import FeedHealthJob, SilenceJob
from quoteloom.streaming.price_alerts import PriceAlertJob, WatchListJob
from quoteloom.streaming.replay import (
    BAR_ARRIVAL_ORDER,
    BATCH_ROWS_SETTING,
    Replay,
    replay_messages,
)
from quoteloom.streaming.sinks import (
    AlertSink,
    PartitionedKeyedTable,
    KeyedTable,
    Outlet,
)
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_bar,
    make_message,
    get_executed_plan,
    collect_sorted_rows,
    rule,
    make_tick,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {SHUFFLE_PARTITIONS: "2"}):
        yield


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def replay(spark, tmp_path):
    return Replay(spark, str(tmp_path / "feed"))


def run_job_on_rows(replay, job, *rows):
    """Start the job, let it process the rows and stop it."""
    replay.feed(local_frame(replay.spark, rows, replay.schema), [job])


def simulate_crash_before_commit(replay, job):
    """Act as if the job had crashed after storing its last batch but before committing it."""
    commits = Path(job.checkpoint, "commits")
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    drain([job], replay.stream())
    assert (commits / str(last)).exists()


@pytest.mark.parametrize("job_class", [PriceAlertJob, WatchListJob])
def test_cooldowns_outlive_stops_and_redone_batches(
    spark, folder, replay, capsys, job_class
):
    rules = local_frame(
        spark, [rule(2, ">", 5.0), rule(1, ">", 5.0, symbol="AAA")], RULE
    )
    job = job_class(spark, folder, rules, outlet=Outlet(echo=True))
    run_job_on_rows(
        replay, job, make_tick(2, 0, 6), make_tick(1, 0, 6), make_tick(3, 0, 6, "BBB")
    )
    assert capsys.readouterr().out.count("Price Alert") == 2
    run_job_on_rows(
        replay,
        job,
        make_tick(4, 299.999999, 6),
        make_tick(5, 300, 6),
        make_tick(6, 599, 6),
    )
    simulate_crash_before_commit(replay, job)
    assert collect_sorted_rows(job.read(), "message_id", "rule_id", "status") == [
        (1, 1, "suppressed"),
        (3, 2, "suppressed"),
        (5, 1, "suppressed"),
    ]


def test_a_failed_delivery_loses_no_alert_and_changes_no_cooldown(
    spark, folder, replay, tmp_path, caplog
):
    offered = tmp_path / "offered.txt"

    def receiver(text):
        with offered.open("a") as file:
            file.write("offer\n")
        DryRunReceiver(200)(text)

    rules = local_frame(
        spark, [rule(1, ">", 5.0, message="x" * 200), rule(2, ">", 4.0)], RULE
    )
    job = PriceAlertJob(spark, folder, rules, outlet=Outlet(receiver))
    run_job_on_rows(replay, job, make_tick(1, 0, 6), make_tick(2, 1, 6))
    assert collect_sorted_rows(job.read(), "rule_id", "status") == [
        (1, "failed"),
        (2, "sent"),
    ]
    assert offered.read_text().count("offer") == 2
    assert "1 failed deliveries" in caplog.text


def test_the_chat_receiver_posts_markdown():
    # The address and its token are made up for the test.
    receiver = ChatReceiver("https://chat.invalid/bot-token/send", "room")
    with patch("quoteloom.streaming.delivery.urlopen") as urlopen:
        receiver("*hello*")
    request = urlopen.call_args.args[0]
    expected = {"chat_id": "room", "text": "*hello*", "parse_mode": "Markdown"}
    assert json.loads(request.data) == expected
    assert "token" not in repr(receiver)


def test_a_refusal_of_the_chat_service_carries_its_reason():
    refusal = HTTPError(
        "https://chat.invalid/", 400, "Bad Request", {}, BytesIO(b"bad markup")
    )
    with (
        patch("quoteloom.streaming.delivery.urlopen", side_effect=refusal),
        pytest.raises(ConnectionError, match="400: bad markup"),
    ):
        ChatReceiver("https://chat.invalid/", "room")("*hello")


def test_a_heartbeat_closes_a_window_that_late_ticks_cannot_reopen(
    spark, folder, replay, caplog
):
    job = BurstJob(spark, folder)
    ticks = [
        make_tick(index, index, price)
        for index, price in enumerate([2, 4, 4, 4, 5, 5, 7, 9])
    ]
    steps = [
        (ticks, []),
        ([make_message(8, 61, feed.HEARTBEAT)], [(timestamp_at(-240), 8, 2, 5)]),
        ([make_message(9, 900, feed.HEARTBEAT)], [(timestamp_at(-240), 8, 2, 5)]),
        (
            [make_tick(10 + index, 0, 9 * index, "LATE") for index in range(5)],
            [(timestamp_at(-240), 8, 2, 5)],
        ),
    ]
    with running([job], replay.stream()) as queries:
        for messages, bursts in steps:
            replay.publish(local_frame(spark, messages, MESSAGE), queries)
            stored = collect_sorted_rows(
                job.read(), "window_start", "price_count", "std_dev", "mean_price"
            )
            assert stored == bursts
    assert job.read().first().emitted_at is not None
    follow(queries)
    assert "came after their window had closed" in caplog.text


def test_mistimed_ticks_are_dropped_and_counted(spark, folder, caplog):
    caplog.set_level(logging.INFO, "quoteloom")
    job = EventTimeBurstJob(spark, folder, BurstSettings(min_ticks=2))
    quoted = {"timestamp": timestamp_at(0).isoformat()}
    ticks = [
        make_tick(1, -600, 1, **quoted),
        make_tick(2, 600, 3, **quoted),
        make_tick(3, 601, 99, **quoted),
    ]
    replay_messages(
        local_frame(spark, [*ticks, make_tick(4, 0, 99, timestamp=None)], MESSAGE), job
    )
    assert collect_sorted_rows(job.read(), "price_count", "mean_price") == [(2, 2)]
    assert "mistimed ticks: {'dropped': 2}" in caplog.text


def test_a_silence_is_reported_while_it_lasts_and_closed_when_it_ends(
    spark, folder, replay
):
    job = SilenceJob(spark, folder)
    run_job_on_rows(replay, job, make_tick(1, 0, 1), make_message(2, 1800, None))
    assert collect_sorted_rows(job.read()) == []
    run_job_on_rows(replay, job, make_message(3, 1801.5, feed.HEARTBEAT))
    assert collect_sorted_rows(job.read()) == [("AAA", timestamp_at(0), None, 1801)]
    run_job_on_rows(replay, job, make_tick(4, 5000, None))
    assert collect_sorted_rows(job.read()) == [
        ("AAA", timestamp_at(0), timestamp_at(5000), 5000)
    ]


def test_copies_are_recognised_across_a_crash_before_the_state(
    spark, folder, replay, caplog
):
    caplog.set_level(logging.INFO, "quoteloom")
    job = DeduplicationJob(spark, folder)
    text = make_tick(0, 0, 1)["value"]
    run_job_on_rows(replay, job, make_message(1, 0, text), make_message(2, 500, text))
    with (
        patch.object(AtomicTable, "replace", side_effect=OSError),
        pytest.raises(StreamingQueryException),
    ):
        run_job_on_rows(
            replay, job, make_message(3, 1100, text), make_message(4, 1701, text)
        )
    drain([job], replay.stream())
    assert collect_sorted_rows(job.read(), "message_id") == [(1,), (4,)]
    assert "batch 1: dropped 1 redelivered ticks" in caplog.text


def test_batches_that_keep_no_tick_are_still_counted_and_remembered(
    spark, folder, replay, caplog
):
    caplog.set_level(logging.INFO, "quoteloom")
    job = DeduplicationJob(spark, folder)
    text = make_tick(0, 0, 1)["value"]
    # Made-up broken messages: without a text, cut off, and without a time.
    broken = [
        make_message(1, 0, None),
        make_message(2, 0, "{"),
        make_message(3, 0, text) | {"received_at": None},
    ]
    run_job_on_rows(replay, job, *broken)
    run_job_on_rows(
        replay,
        job,
        make_message(4, 0, text),
        make_message(4, 0, text),
        make_tick(5, 1, None),
    )
    run_job_on_rows(
        replay, job, make_message(6, 600, text), make_message(7, 1200, text)
    )
    assert spark.read.parquet(f"{folder}/recent/slot-0").count() == 1
    run_job_on_rows(replay, job, make_message(8, 1700, ""))
    run_job_on_rows(
        replay, job, make_message(9, 1800, text), make_message(10, 2401, text)
    )
    assert collect_sorted_rows(job.read(), "message_id", "price") == [
        (4, 1.0),
        (5, None),
        (10, 1.0),
    ]
    for batch, dropped in enumerate([0, 1, 2, 0, 1]):
        assert f"batch {batch}: dropped {dropped} redelivered ticks" in caplog.text


def test_one_sort_finds_the_pauses_and_each_keys_latest_activity(spark):
    seen = [
        ("tied", timestamp_at(5)),
        ("late", timestamp_at(900)),
        ("quiet", timestamp_at(1)),
        (None, timestamp_at(0)),
    ]
    arrivals = [
        ("tied", timestamp_at(5)),
        ("late", timestamp_at(5)),
        ("new", timestamp_at(5)),
        (None, timestamp_at(5)),
        (None, timestamp_at(700)),
    ]
    events = spark.createDataFrame(
        2 * arrivals, "key string, received_at timestamp_ntz"
    )
    last_seen = spark.createDataFrame(seen, "key string, last_at timestamp_ntz")
    linked = with_activity_gaps(
        activity_buckets(events, "key", 600), last_seen, "key", 600
    )
    plan = get_executed_plan(linked)
    assert collect_sorted_rows(linked.filter("after_pause"), "key", "previous_at") == [
        (None, timestamp_at(5))
    ]
    assert_same_rows(
        [
            (row.key, row.first_at, row.last_at)
            for row in linked.collect()
            if row.is_latest
        ],
        [
            *((key, None, last_at) for key, last_at in seen if key),
            ("new", timestamp_at(5), timestamp_at(5)),
            (None, timestamp_at(700), timestamp_at(700)),
        ],
    )
    assert (plan.count("Sort ["), plan.count("Window [")) == (1, 1)


@pytest.mark.parametrize(
    "job_class",
    [
        TickLandingJob,
        DeduplicationJob,
        LiveBarJob,
        LatestQuoteJob,
        HourlyMoverJob,
        FeedHealthJob,
        SilenceJob,
    ],
)
def test_a_redone_batch_changes_no_table(spark, folder, replay, job_class):
    job = job_class(spark, folder)
    payload = {"price": 1, "volume": 2}
    run_job_on_rows(
        replay,
        job,
        *(make_tick(index, 4000 * index, None, payload=payload) for index in range(3)),
    )
    stored = collect_sorted_rows(job.read())
    simulate_crash_before_commit(replay, job)
    assert stored and collect_sorted_rows(job.read()) == stored


def test_a_replay_refuses_a_job_that_has_run_before(spark, folder):
    job = TickLandingJob(spark, folder)
    log = local_frame(spark, [make_tick(1, 0, 1)], MESSAGE)
    replay_messages(log, job)
    with pytest.raises(FileExistsError):
        replay_messages(log, job)
    assert job.read().count() == 1


def test_the_end_of_a_replay_closes_windows_but_is_no_message(spark, folder):
    movers, health, silences = jobs = [
        job_class(spark, f"{folder}/{job_class.__name__}")
        for job_class in (HourlyMoverJob, FeedHealthJob, SilenceJob)
    ]
    replay_messages(
        local_frame(spark, [make_tick(1, 0, None, payload={"volume": 2})], MESSAGE),
        *jobs,
    )
    assert collect_sorted_rows(movers.read(), "volume") == [(2,)]
    assert collect_sorted_rows(health.read(), "messages") == [(1,)]
    assert collect_sorted_rows(silences.read()) == []


def test_each_series_has_its_own_progress_mark(spark, folder, tmp_path):
    replay = Replay(spark, str(tmp_path / "bars"), STORED_BAR, BAR_ARRIVAL_ORDER)
    job = IndicatorJob(spark, folder)
    run_job_on_rows(replay, job, make_bar(5, 1.0), make_bar(1, 1.0, symbol="SLOW"))
    run_job_on_rows(replay, job, make_bar(4, 2.0), make_bar(2, 2.0, symbol="SLOW"))
    simulate_crash_before_commit(replay, job)
    assert collect_sorted_rows(job.read(), "symbol", "bar_count", "close") == [
        ("AAA", 1, 1),
        ("SLOW", 2, 2),
    ]


def test_a_backlog_with_a_lagging_topic_loses_nothing_however_it_is_cut(
    spark, tmp_path
):
    def spell(symbol, start):
        payloads = [{"price": 10 * step, "volume": 1} for step in range(5)]
        return [
            make_tick(start + n, start + n, None, symbol, payload=p)
            for n, p in enumerate(payloads)
        ]

    def new_jobs(name):
        kinds = (BurstJob, HourlyMoverJob, FeedHealthJob)
        return [kind(spark, f"{tmp_path}/{name}/{kind.__name__}") for kind in kinds]

    dropped = str(tmp_path / "dropped")
    lagging = [row | {"topic": "quotes.crypto"} for row in spell("LAG", 0)]
    for rows in (
        spell("AAA", 7200),
        [make_message(99, 20_000, feed.HEARTBEAT)],
        lagging,
    ):
        local_frame(spark, rows, MESSAGE).coalesce(1).write.mode("append").parquet(
            dropped
        )
    live = new_jobs("live")
    replayed = new_jobs("replayed")
    drain(live, feed.read_message_file_stream(spark, dropped))
    with session_settings(spark, {BATCH_ROWS_SETTING: "4"}):
        replay_messages(spark.read.parquet(dropped), *replayed)
    for bursts, movers, health in (live, replayed):
        assert collect_sorted_rows(bursts.read(), "symbol", "price_count") == [
            ("AAA", 5),
            ("LAG", 5),
        ]
        assert collect_sorted_rows(movers.read(), "symbol", "volume") == [
            ("AAA", 5),
            ("LAG", 5),
        ]
        assert collect_sorted_rows(health.read(), "messages") == [(1,), (5,), (5,)]


def test_messages_behind_the_feeds_clock_are_kept(spark, folder, replay):
    job = LateMessageJob(spark, folder, lateness_s=10)
    run_job_on_rows(replay, job, make_tick(1, 100, 1), make_tick(2, 0, 1))
    run_job_on_rows(
        replay, job, make_tick(3, 90, 1), make_tick(4, 89, 1), make_tick(5, 500, 1)
    )
    assert collect_sorted_rows(job.read(), "message_id") == [(4,)]


def test_a_replay_of_many_batches_starts_its_query_once(spark, folder):
    job = TickLandingJob(spark, folder)
    batch_rows = 2 * spark.sparkContext.defaultParallelism
    log = local_frame(
        spark, [make_tick(index, index, 1) for index in range(12 * batch_rows)], MESSAGE
    )
    with (
        session_settings(spark, {BATCH_ROWS_SETTING: str(batch_rows)}),
        patch.object(job, "start", wraps=job.start) as start,
    ):
        replay_messages(log, job)
    assert start.call_count == 1
    assert len(list(Path(job.checkpoint, "commits").glob("[0-9]*"))) == 12
    assert collect_sorted_rows(job.read(), "message_id") == collect_sorted_rows(
        log, "message_id"
    )


@pytest.mark.parametrize("job_class", [PriceAlertJob, WatchListJob])
def test_a_symbol_with_half_of_all_ticks_is_split_and_fires_as_in_a_loop(
    spark, folder, job_class
):
    random = Random(1)
    ticks = []
    last_fired = {}
    expected = []
    for index, second in enumerate(sorted(random.choices(range(20_000), k=2000))):
        symbol = random.choice(["HOT", f"S{index % 20}"])
        price = random.randrange(10)
        ticks.append(make_tick(index, second, price, symbol))
        if price > 2 and second - last_fired.get(symbol, -300) >= 300:
            last_fired[symbol] = second
            expected.append((index,))
    job = job_class(spark, folder, local_frame(spark, [rule(1, ">", 2.0)], RULE))
    with session_settings(spark, {BATCH_ROWS_SETTING: "1000", HOT_KEY_SETTING: "300"}):
        replay_messages(local_frame(spark, ticks, MESSAGE), job)
    assert collect_sorted_rows(job.read(), "message_id") == expected


def test_a_batch_of_one_key_leaves_the_other_keys_files_alone(spark, folder):
    schema = record(key=TEXT, value=LONG)
    table = KeyedTable(spark, folder, schema, ["key"], ring=2)
    expected = {}
    for batch_id, keys in enumerate([["a", "b", None], ["a"], [None], ["c"], ["a"]]):
        files = set(Path(folder).rglob("*.parquet"))
        rows = local_frame(
            spark, [{"key": key, "value": batch_id} for key in keys], schema
        )
        table.upsert(rows, batch_id)
        table.upsert(rows.limit(0), batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        assert dict(
            collect_sorted_rows(table.read())
        ) == expected and table.read().count() == len(expected)
        if batch_id == 2:
            changed = files ^ set(Path(folder).rglob("*.parquet"))
            assert {path.parent.name for path in changed} == {"changes-2"}


def test_a_fold_of_a_history_rewrites_only_the_changed_days(spark, folder):
    schema = record(key=LONG, day=DATE, value=LONG)
    table = PartitionedKeyedTable(spark, folder, schema, ["key"], "day", ring=2)
    expected = {}
    first_day = []
    for batch_id, keys in enumerate([[0, 1], [0, 2], [2, 3], [], [3], [4]]):
        rows = [
            {"key": key, "day": timestamp_at(days=key // 2).date(), "value": batch_id}
            for key in keys
        ]
        table.upsert(local_frame(spark, rows, schema), batch_id)
        table.upsert(local_frame(spark, [], schema), batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        assert collect_sorted_rows(table.read(), "key", "value") == sorted(
            expected.items()
        )
        first_day.append(
            set(Path(folder).glob(f"base/day={timestamp_at().date()}/*.parquet"))
        )
    assert not first_day[0] and first_day[1] and first_day[1] == first_day[-1]


def test_an_alert_waits_for_its_burst_across_batches_and_crashes(spark, folder, replay):
    job = ConfirmedBurstJob(
        spark, folder, local_frame(spark, [rule(7, ">", 8.0)], RULE)
    )
    with session_settings(spark, {HOT_KEY_SETTING: "1"}):
        run_job_on_rows(
            replay,
            job,
            *(make_tick(n, n, price) for n, price in enumerate([2, 9, 9, 4, 9])),
        )
    with (
        patch.object(AlertSink, "write", side_effect=OSError),
        pytest.raises(StreamingQueryException),
    ):
        run_job_on_rows(replay, job, make_tick(5, 5000, 9, "LATER"))
    drain([job], replay.stream())
    run_job_on_rows(replay, job, make_tick(6, 5001, 9, "LATER"))
    simulate_crash_before_commit(replay, job)
    confirmation = (
        "symbol",
        "window_start",
        "price_alerts",
        "first_message_id",
        "first_rule_id",
    )
    assert collect_sorted_rows(job.read(), *confirmation) == [
        ("AAA", timestamp_at(-240), 1, 1, 7)
    ]
    waiting = AtomicTable(spark, f"{folder}/waiting", record(message_id=LONG))
    assert collect_sorted_rows(waiting.read()) == [(5,)]


def test_clock_pulses_close_windows_while_a_followed_folder_is_quiet(
    spark, folder, tmp_path
):
    dropped = str(tmp_path / "dropped")
    ticks = [make_tick(index, 0, index) for index in range(5)]
    local_frame(spark, ticks, MESSAGE).write.parquet(dropped)
    source = feed.with_processing_time(
        feed.with_heartbeats(feed.read_message_file_stream(spark, dropped))
    )
    job = BurstJob(spark, folder, BurstSettings(window_size_s=1, slide_size_s=1))
    with running([job], source, processingTime="1 second") as (query,):
        for _ in range(300):
            if query.awaitTermination(1) or not job.read().isEmpty():
                break
    assert collect_sorted_rows(job.read(), "symbol", "price_count") == [("AAA", 5)]
