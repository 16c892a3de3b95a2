"""Batch inference with a user-supplied LLM. Calls are slow and costly, so replies are cached to avoid repeat calls."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, expr, lit, sha2
from pyspark.sql.pandas.types import to_arrow_type

from stewardlake.functions.batching import RefusalErrors, call_in_batches
from stewardlake.operators.joins import get_new_rows
from stewardlake.operators.salting import salted_join
from stewardlake.operators.sizing import limit_arrow_batch_size, repartition_by_key
from stewardlake.schemas import TEXT, struct
from stewardlake.session import scratch_folder
from stewardlake.sources.formats import PARQUET
from stewardlake.sources.store import Store, append

REPLIES = "replies"

_REPLY_SCHEMA = struct(reply=TEXT, error=TEXT)


class Prompt(NamedTuple):
    """Model input: the system instructions, the prompt text, and the passages included in that text."""

    instructions: str
    text: str
    passages: list[str]


# Takes a batch of prompts and returns one reply for each. It is sent to the executors, so it has to be picklable.
ChatModel = Callable[[list[Prompt]], Sequence[str]]


def quote_first_passage(prompts: list[Prompt]) -> list[str]:
    """Return the top-ranked passage for each prompt. Used as an offline model."""
    return [prompt.passages[0] if prompt.passages else "" for prompt in prompts]


@dataclass(frozen=True)
class Chat:
    """A chat model with its batching settings: prompts per call and approximate prompts per commit.

    `name` is part of the reply cache key, so use a different name for each model and version.
    `refusals` lists the exceptions the model raises to reject an individual prompt. Any other error fails the job.
    """

    model: ChatModel = quote_first_passage
    batch_size: int = 32
    prompts_per_commit: int = 1_000_000
    name: str = ""
    refusals: RefusalErrors = ()

    def ask(self, prompts: DataFrame, instructions: str, store: Store) -> DataFrame:
        """Add `reply` and `error` to materialized rows with `prompt` and `passages`; both are null for a null prompt.

        Identical prompts are deduplicated, including across runs. An interrupted run loses only its in-progress
        commit, and refused prompts are retried on the next run.
        """
        store.create({REPLIES: struct(prompt_key=TEXT, reply=TEXT, error=TEXT)})
        request_text = concat(lit(f"{self.name}\n{instructions}\n"), "prompt")
        keyed = prompts.withColumn("prompt_key", sha2(request_text, 256))
        non_null_prompts = keyed.where("prompt IS NOT NULL").select(
            "prompt_key", "prompt", "passages"
        )
        cached_replies = store.read(REPLIES).where("error IS NULL")
        pending_prompts = get_new_rows(
            non_null_prompts.dropDuplicates(["prompt_key"]),
            cached_replies,
            ["prompt_key"],
        )
        for shard in self._shares(
            pending_prompts, math.ceil(prompts.count() / self.prompts_per_commit)
        ):
            store.commit(append(REPLIES, self._call_model(shard, instructions)))

        replies = (
            store.read(REPLIES, keyed.select("prompt_key"))
            .groupBy("prompt_key")
            .agg(
                F.max("reply").alias("reply"),
                expr("if(count(reply) = 0, max(error), NULL) AS error"),
            )
        )
        return salted_join(keyed, replies, "prompt_key", "left").drop("prompt_key")

    @staticmethod
    def _shares(prompts: DataFrame, num_shards: int) -> list[DataFrame]:
        """Hash-partition the prompts into `num_shards` roughly equal shards that can be read independently."""
        if num_shards <= 1:
            return [prompts]
        spark = prompts.sparkSession
        sharded = prompts.withColumn(
            "share", expr(f"pmod(xxhash64(prompt_key), {num_shards})")
        )
        folder = scratch_folder(spark, "prompts")
        PARQUET.write(sharded, folder, partition_by=["share"])
        materialized = PARQUET.read(spark, [folder], sharded.schema)
        return [
            materialized.where(f"share = {shard_id}") for shard_id in range(num_shards)
        ]

    def _call_model(self, prompts: DataFrame, instructions: str) -> DataFrame:
        model = self.model
        batch_size = self.batch_size
        refusals = self.refusals
        reply_type = to_arrow_type(_REPLY_SCHEMA)

        def generate_replies(batch: list[Prompt]) -> list[str]:
            return [reply or "" for reply in model(batch)]

        @arrow_udf(_REPLY_SCHEMA)
        def call_model_udf(texts: pa.Array, passages: pa.Array) -> pa.Array:
            batch = [
                Prompt(instructions, *prompt)
                for prompt in zip(texts.to_pylist(), passages.to_pylist())
            ]
            return pa.array(
                list(call_in_batches(generate_replies, batch, batch_size, refusals)),
                reply_type,
            )

        limit_arrow_batch_size(prompts.sparkSession)
        outcome = call_model_udf.asNondeterministic()("prompt", "passages")
        return (
            repartition_by_key(prompts, "prompt_key")
            .withColumn("outcome", outcome)
            .select("prompt_key", "outcome.*")
        )
