"""Command-line interface with one subcommand per job and options derived from its signature.

A DataFrame or `Table` parameter becomes an option for the location of the table with that name.
A config dataclass parameter, such as `Sink`, expands to one option per field.
"""

import argparse
import dataclasses
import inspect
import logging
import re
import signal
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logweir import plans
from logweir.jobs import (
    decoding,
    forecasting,
    maintenance,
    merging,
    publishing,
    recovery,
    repartitioning,
)
from logweir.session import build_session
from logweir.sources.schemas import RecordSchema
from logweir.sources.tables import Table
from logweir.streaming import (
    broker,
    counts,
    deadlines,
    deliveries,
    device_map,
    devices,
    files,
    frames,
    history,
    lag,
    lag_alarms,
    patients,
    payments,
    subscriptions,
)
from logweir.streaming.sink import Sink, await_termination

JOBS = (
    counts.count_words,
    counts.count_parking,
    counts.track_hot_keys,
    devices.monitor_devices,
    devices.monitor_heartbeats,
    devices.escalate_silence,
    devices.saved_state,
    devices.state_changes,
    patients.alarm_on_high_pressure,
    patients.monitor_patients,
    patients.summarise_pressure,
    patients.watch_patterns,
    patients.standing_alerts,
    device_map.route_readings,
    subscriptions.subscribe,
    subscriptions.handle_events,
    subscriptions.drain_backlog,
    subscriptions.mirror_topic,
    history.keep_history,
    history.read_history,
    deliveries.process_once,
    deliveries.drop_redeliveries,
    deadlines.flag_overdue,
    lag.monitor_lag,
    lag.read_lag,
    lag_alarms.alarm_on_lag,
    payments.split_payments,
    payments.settle_payments,
    frames.consume_frames,
    files.ingest_lines,
    publishing.republish,
    publishing.ingest_key_values,
    publishing.publish_customers,
    publishing.publish_payment_batches,
    decoding.decode_positions,
    decoding.decode_heartbeats,
    decoding.decode_observations,
    decoding.deliver_to_hospitals,
    decoding.deliver_to_nurse,
    maintenance.compact_topics,
    maintenance.apply_retention,
    maintenance.write_in_order,
    maintenance.export_text,
    merging.load_catalog,
    merging.merge_prices,
    merging.upsert_users,
    recovery.reset_bookmarks,
    recovery.recover_group,
    recovery.redrive,
    recovery.redrive_corrected,
    recovery.process_topic,
    recovery.process_new,
    repartitioning.repartition_topics,
    forecasting.predict_device_failures,
    forecasting.forecast_high_pressure,
)

# Streaming job parameters that are read as static DataFrames, mapped to their table names.
_STATIC_INPUT_TABLES = {"start_after": "topic_log"}
_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job or a predefined query."""
    run_command(_build_parser(), argv, spark)


def run_command(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    """Run a command to completion, then show or save its result, if any."""
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = _call_with_options(options["job"], options, spark or build_session())
    if isinstance(result, StreamingQuery):
        with _stop_on_signals(result):
            await_termination(result)
    elif options.get("save"):
        result.write.parquet(options["save"])
    elif isinstance(result, DataFrame):
        result.show(truncate=60)


def period(text: str) -> timedelta:
    """Parse a duration such as ``250ms``, ``20s``, ``5m``, ``2h`` or ``7d``."""
    match = re.fullmatch(rf"(\d+(?:\.\d+)?)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a period such as 20s, 5m or 2h"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


def position(text: str) -> str | int | datetime:
    """Parse a partition position: a keyword such as ``earliest``, an offset or a timestamp."""
    if text.isalpha():
        return text
    return int(text) if text.isdigit() else datetime.fromisoformat(text)


def schema_file(text: str) -> RecordSchema:
    """Load an Avro record schema from a file named after its schema id, such as ``2.avsc``."""
    path = Path(text)
    return RecordSchema.from_avro(int(path.stem), path.read_text(encoding="utf-8"))


_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    timedelta: {"type": period, "metavar": "PERIOD"},
    datetime: {"type": datetime.fromisoformat, "metavar": "TIME"},
    str | int | datetime: {"type": position},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    RecordSchema: {"type": schema_file, "metavar": "FILE"},
    Sequence[RecordSchema]: {"type": schema_file, "metavar": "FILE", "nargs": "+"},
    DataFrame: {"metavar": "LOCATION"},
    Table: {"metavar": "LOCATION"},
}
_OPTION_TYPES |= {
    annotation | None: kwargs for annotation, kwargs in _OPTION_TYPES.items()
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logweir")
    subparsers = add_commands(parser, JOBS, "COMMAND")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    add_commands(query_parser, plans.get_query_registry().values(), "QUERY")
    return parser


def add_commands(
    parser: argparse.ArgumentParser, jobs: Iterable[Callable], metavar: str
) -> argparse.Action:
    """Add one subcommand per job to the parser."""
    subparsers = parser.add_subparsers(required=True, metavar=metavar)
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        signature = inspect.signature(job)
        return_type = signature.return_annotation
        if return_type is DataFrame:
            subparser.add_argument(
                "--save", help="write the result to this folder, as Parquet"
            )
        elif (
            return_type is StreamingQuery
            and "bytes_per_batch" not in signature.parameters
        ):
            subparser.add_argument(
                "--bytes-per-batch", type=int, help="limit the input of a batch"
            )
    return subparsers


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        annotation = parameter.annotation
        if dataclasses.is_dataclass(annotation) and annotation is not Table:
            _add_options(parser, annotation)
        elif annotation in _OPTION_TYPES:
            if parameter.default is parameter.empty:
                kwargs = {"required": True}
            else:
                kwargs = {"default": parameter.default, "help": "default: %(default)s"}
            parser.add_argument(
                f"--{_to_kebab_case(name)}", **_OPTION_TYPES[annotation], **kwargs
            )


def _call_with_options(func: Callable, options: dict, spark: SparkSession) -> object:
    signature = inspect.signature(func)
    is_streaming = signature.return_annotation is StreamingQuery
    kwargs = {}
    for name, parameter in signature.parameters.items():
        annotation = parameter.annotation
        if annotation is SparkSession:
            kwargs[name] = spark
        elif annotation is Table:
            kwargs[name] = Table(spark, name, options[name])
        elif annotation is Sink and broker.is_broker_address(options["output"]):
            kwargs[name] = _call_with_options(broker.BrokerSink, options, spark)
        elif dataclasses.is_dataclass(annotation):
            kwargs[name] = _call_with_options(annotation, options, spark)
        elif annotation in (DataFrame, DataFrame | None) and options[name]:
            kwargs[name] = _read_input(spark, name, options, is_streaming)
        elif name in options:
            kwargs[name] = options[name]
    return func(**kwargs)


def _read_input(
    spark: SparkSession, name: str, options: dict, is_streaming: bool
) -> DataFrame:
    location = options[name]
    if name in _STATIC_INPUT_TABLES or not is_streaming:
        return Table(spark, _STATIC_INPUT_TABLES.get(name, name), location).read()
    if broker.is_broker_address(location):
        return broker.stream(spark, name, location)
    if location.endswith((".txt", ".tsv")):
        return files.stream(spark, name, location, options["bytes_per_batch"])
    return Table(spark, name, location).stream(options["bytes_per_batch"])


@contextmanager
def _stop_on_signals(query: StreamingQuery) -> Iterator[None]:
    """Stop the streaming query gracefully on SIGINT (Ctrl-C) or SIGTERM."""

    def stop_query(*_: object) -> None:
        # Use a new thread: the interrupted one is blocked in a JVM call and cannot make another.
        threading.Thread(target=query.stop).start()

    old_handlers = {
        sig: signal.signal(sig, stop_query) for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
