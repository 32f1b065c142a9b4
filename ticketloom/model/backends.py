"""Pluggable model backends that turn a DataFrame of requests into replies."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from ticketloom.model.calling import CALL_SCHEMA, ModelClient, call_until_readable
from ticketloom.model.clients import CLIENTS_BY_API, PlaybackClient
from ticketloom.model.journal import Journal
from ticketloom.operators.relational import (
    materialize_and_broadcast_if_small,
    join_lookup,
)
from ticketloom.operators.replies import (
    select_attempts_within_budget,
    filter_calls_by_stage,
    mark_readable,
)
from ticketloom.settings import DEFAULT_POLICY, CallPolicy
from ticketloom.sources.tables import read_table

SETTINGS_PREFIX = "spark.ticketloom.model"

# Offline backends can commit large batches, because rerunning a lost batch has no API cost.
OFFLINE_REQUESTS_PER_COMMIT = 10_000_000

# Job metrics over a backend's output: attempts sent, and attempts recovered from the journal.
CALL_METRICS = {
    "sent": "coalesce(sum(size(calls) - recovered), 0)",
    "recovered": "coalesce(sum(recovered), 0)",
}


class ModelBackend(Protocol):
    # True if requests are billed and replies depend only on the prompt, which makes them worth reusing.
    is_paid: bool

    @property
    def identity(self) -> str:
        """Identifier for the backend and its settings."""

    @property
    def requests_per_commit(self) -> int:
        """Maximum number of requests a job may make before committing the replies."""

    def ask(
        self,
        requests: DataFrame,
        prompt: Column,
        stage: str,
        journal: Journal | None = None,
    ) -> DataFrame:
        """Add a ``calls`` column with the ordered attempts for each row's prompt. Rows must have a ``ticket_id``.

        Only the last attempt can be readable. ``recovered`` counts the attempts restored from ``journal``. Without a
        journal, every action on the result may call the model again, so write it once and read it back.
        """


@dataclass(frozen=True)
class LiveBackend:
    """Calls a model with the concurrency set by the policy. Each thread throttles and retries its own requests.

    Disable ``keeps_journal`` if executors cannot write to the output directory through PyArrow.
    """

    client: ModelClient
    policy: CallPolicy = DEFAULT_POLICY
    keeps_journal: bool = True

    is_paid = True

    @property
    def identity(self) -> str:
        return f"live {self.client.identity}"

    @property
    def requests_per_commit(self) -> int:
        return self.policy.requests_per_commit

    def ask(
        self,
        requests: DataFrame,
        prompt: Column,
        stage: str,
        journal: Journal | None = None,
    ) -> DataFrame:
        client = self.client

        def connect() -> Callable[..., ModelClient]:
            client.connect()
            return lambda *_: client

        return _call_in_workers(
            requests, prompt, self, journal if self.keeps_journal else None, connect
        )


@dataclass(frozen=True)
class RecordedBackend:
    """Replays logged calls by ticket, ignoring the prompt. Set ``provider`` to replay only that provider's calls.

    Applies the same attempt limit as a live model, but never waits, and a lost batch is free to rerun.
    """

    call_log: DataFrame
    policy: CallPolicy = DEFAULT_POLICY
    provider: str | None = None
    requests_per_commit: int = OFFLINE_REQUESTS_PER_COMMIT

    is_paid = False

    @property
    def identity(self) -> str:
        return f"recorded {self.provider or 'calls'}"

    def ask(
        self,
        requests: DataFrame,
        prompt: Column,
        stage: str,
        journal: Journal | None = None,
    ) -> DataFrame:
        stage_calls = filter_calls_by_stage(self.call_log, stage)
        if self.provider:
            stage_calls = stage_calls.where(col("provider") == self.provider)
        matched_calls = join_lookup(
            stage_calls,
            materialize_and_broadcast_if_small(requests.select("ticket_id")),
            ["ticket_id"],
            "left_semi",
        )
        call_sql = "struct(provider, called_at, latency_ms, http_status, reply) AS call"
        calls = (
            select_attempts_within_budget(mark_readable(matched_calls), self.policy)
            .groupBy("ticket_id")
            .agg(
                expr(
                    f"sort_array(collect_list(struct(attempt_no, {call_sql}))).call AS calls"
                )
            )
        )
        new_columns = {"calls": coalesce("calls", array()), "recovered": lit(0)}
        return join_lookup(requests, calls, ["ticket_id"], "left").withColumns(
            new_columns
        )


@dataclass(frozen=True)
class DryRunBackend:
    """Replays logged calls through the live worker, retry and journal code, to exercise it without API cost.

    A ticket's nth attempt returns its nth distinct logged call, or no response once those are exhausted.
    """

    call_log: DataFrame
    policy: CallPolicy = CallPolicy(pause_seconds=0, retry_wait_seconds=0)

    identity = "rehearsal"
    requests_per_commit = OFFLINE_REQUESTS_PER_COMMIT
    is_paid = False

    def ask(
        self,
        requests: DataFrame,
        prompt: Column,
        stage: str,
        journal: Journal | None = None,
    ) -> DataFrame:
        recorded = RecordedBackend(self.call_log, self.policy).ask(
            requests, prompt, stage
        )
        playback_requests = recorded.selectExpr(*requests.columns, "calls AS _script")

        def create_client(request: dict[str, Any], attempt_count: int) -> ModelClient:
            return PlaybackClient(request["_script"][attempt_count:])

        return _call_in_workers(
            playback_requests, prompt, self, journal, lambda: create_client
        ).drop("_script")


def with_last_call(replies: DataFrame) -> DataFrame:
    """Replace ``calls`` with an ``attempts`` count and the last call's fields, which are null if there are no calls."""
    return replies.selectExpr(
        "* EXCEPT (calls)",
        "size(calls) AS attempts",
        "try_element_at(calls, -1) AS _last",
    ).selectExpr("* EXCEPT (_last)", "_last.*")


def recorded_backend(
    spark: SparkSession, data_dir: str, provider: str | None = None
) -> RecordedBackend:
    """Create a backend that replays the ``model_calls`` table."""
    return RecordedBackend(
        read_table(spark, data_dir, "model_calls"), provider=provider
    )


def configured_backend(spark: SparkSession, stage: str) -> LiveBackend:
    """Create a stage's live backend from the Spark config. Raise ``ValueError`` if no model is configured.

    Each setting is read from ``spark.ticketloom.model.<stage>.<name>``, falling back to the key without the stage.
    ``url`` and ``name`` are required; ``api``, ``key_variable``, ``system_message``, ``temperature``, ``journal`` and
    the fields of ``CallPolicy`` are optional.
    """

    def get_conf(name: str) -> str | None:
        fallback = spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)
        return spark.conf.get(f"{SETTINGS_PREFIX}.{stage}.{name}", fallback)

    api = get_conf("api") or "chat-completions"
    if not get_conf("url") or not get_conf("name") or api not in CLIENTS_BY_API:
        raise ValueError(
            f"{SETTINGS_PREFIX} needs a url, a name, and an api out of {sorted(CLIENTS_BY_API)}"
        )
    client = CLIENTS_BY_API[api](
        url=get_conf("url"),
        model=get_conf("name"),
        key_variable=get_conf("key_variable"),
        system_message=get_conf("system_message"),
        temperature=float(get_conf("temperature")) if get_conf("temperature") else None,
    )
    overrides = {
        field.name: field.type(get_conf(field.name))
        for field in fields(CallPolicy)
        if get_conf(field.name)
    }
    return LiveBackend(
        client, CallPolicy(**overrides), keeps_journal=get_conf("journal") != "false"
    )


def _call_in_workers(
    requests: DataFrame,
    prompt: Column,
    backend: LiveBackend | DryRunBackend,
    journal: Journal | None,
    connect: Callable[[], Callable[[dict[str, Any], int], ModelClient]],
) -> DataFrame:
    """Call the model for each request on the executors, adding ``calls`` and ``recovered``.

    ``connect`` runs once per task and returns a client factory that takes a request and its attempt count so far.
    """
    policy = backend.policy
    identity = backend.identity
    new_fields = DataType.fromDDL(f"calls array<{CALL_SCHEMA}>, recovered int")
    calls_type = to_arrow_type(new_fields["calls"].dataType)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_client = connect()

        def process_request(
            request: dict[str, Any],
        ) -> tuple[list[dict[str, Any]], int]:
            entries = (
                journal.entries(identity, request["ticket_id"], request["_prompt"])
                if journal
                else None
            )
            recovered = len(entries.recovered) if entries else 0
            return (
                call_until_readable(
                    get_client(request, recovered), request["_prompt"], policy, entries
                ),
                recovered,
            )

        with ThreadPoolExecutor(policy.threads_per_task) as pool:
            for batch in batches:
                calls, recovered = zip(*pool.map(process_request, batch.to_pylist()))
                output_batch = batch.drop_columns("_prompt").append_column(
                    "calls", pa.array(calls, calls_type)
                )
                yield output_batch.append_column(
                    "recovered", pa.array(recovered, pa.int32())
                )

    # Render prompts after repartitioning to keep the template and taxonomy out of the shuffle.
    prompts_df = requests.repartition(
        policy.concurrency // policy.threads_per_task
    ).withColumn("_prompt", prompt)
    return prompts_df.mapInArrow(
        process_partition, StructType([*requests.schema, *new_fields])
    )
