"""Chat-model extraction: ask a model for a post's fields, and parse stored replies.

The model client is supplied by the caller.  Requests run per partition in
``mapInPandas`` with one client per task; the raw replies are returned for
storage first and parsed afterwards, since a retried task asks again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiring_signals.functions.extract import seniority
from hiring_signals.functions.pay import pay
from hiring_signals.functions.text import strip_ws
from hiring_signals.operators.dictionary import match_pattern
from hiring_signals.schemas import MODEL_REPLY

PROMPT = (
    "Extract hiring details from the job post below. Use only what the post states explicitly.\n"
    "Reply with one JSON object and nothing else, with these keys:\n"
    '  "roles": list of job titles offered,\n'
    '  "tech_stack": list of technologies named,\n'
    '  "location": work mode or place as written, or null,\n'
    '  "company": the hiring company, or null.\n'
    "Job post:\n"
)

REPLY_SCHEMA = "post_id string, model string, reply string, error string"

# A chat client: (model, prompt) -> reply text.  It may raise; the error is kept per post.
ChatClient = Callable[[str, str], str]


def ask_model(
    posts: DataFrame,
    client_factory: Callable[[], ChatClient],
    model: str,
    prompt: str = PROMPT,
    parallelism: int | None = None,
) -> DataFrame:
    """One model request per post (columns id, text); returns post_id, model, reply, error.

    ``parallelism`` caps concurrent requests (one client per task).
    """
    rows = posts.select(F.col("id").alias("post_id"), "text")
    if parallelism:
        rows = rows.repartition(parallelism)

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            replies, errors = [], []
            for text in batch["text"]:
                try:
                    replies.append(client(model, prompt + (text or "")))
                    errors.append(None)
                except Exception as err:  # the post keeps its error; other posts go on
                    replies.append(None)
                    errors.append(f"{type(err).__name__}: {err}")
            yield pd.DataFrame({"post_id": batch["post_id"], "model": model, "reply": replies, "error": errors})

    return rows.mapInPandas(call, REPLY_SCHEMA)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Stored replies (reply_id, post_id, reply, error) parsed into fields; failed replies kept with an error.

    ok is true when the payload is exactly one JSON object.  List fields are
    null unless they are arrays of strings and text fields unless strings,
    so the parse runs in Python: Spark's JSON reader would coerce numbers to text.
    """
    return _parsed(replies).select(
        "reply_id",
        "post_id",
        "ok",
        "roles",
        "tech_stack",
        "location",
        "company",
        "roles_category",
        F.when(F.col("reply").isNull(), F.col("error")).when(~F.col("ok"), F.col("parse_error")).alias("error"),
    )


def _parsed(replies: DataFrame) -> DataFrame:
    """All fields found in each reply, and ``bare``: the reply is one JSON object with nothing around it."""
    asked = [F.col(name) if name in replies.columns else F.lit(None).alias(name) for name in ("model", "requested_at")]
    rows = replies.select("reply_id", "post_id", "reply", "error", asked[0].cast("string"), asked[1].cast("timestamp"))
    return rows.mapInPandas(_parse_batches, _PARSED_SCHEMA)


def audit_models(replies: DataFrame, posts: DataFrame) -> DataFrame:
    """Check chat models against their instructions, one row for each model.

    ``replies``, ``bare`` (one JSON object and nothing else) and ``failed`` count its replies.
    ``roles`` and ``techs`` count what its good replies list for known posts (columns id, text), each
    distinct name once a reply; ``roles_invented`` and ``techs_invented`` those that the post does not name.
    Each reply brings its own names, which are looked for in its post only.
    """
    texts = posts.select(F.col("id").alias("post_id"), F.lower("text").alias("lowered"))
    joined = _parsed(replies).join(texts, "post_id", "left")
    counts = {"replies": F.count("*"), "bare": F.count_if("bare"), "failed": F.count_if(~F.col("ok"))}
    for column, label in (("roles", "roles"), ("tech_stack", "techs")):
        listed = F.filter(F.array_distinct(column), lambda name: strip_ws(name) != "")
        listed = F.when(F.col("ok") & F.col("lowered").isNotNull(), listed)
        invented = F.filter(listed, lambda name: ~F.rlike("lowered", match_pattern(F.lower(name), "symbol")))
        for name, items in ((label, listed), (f"{label}_invented", invented)):
            counts[name] = F.coalesce(F.sum(F.coalesce(F.size(items), F.lit(0))), F.lit(0))
    order = ["replies", "bare", "failed", "roles", "roles_invented", "techs", "techs_invented"]
    return joined.groupBy("model").agg(*[counts[name].cast("long").alias(name) for name in order])


def latest_replies(replies: DataFrame) -> DataFrame:
    """The latest good reply for each post (ties: greatest reply_id), parsed."""
    order = [F.desc("requested_at"), F.desc("reply_id")]
    place = F.row_number().over(Window.partitionBy("post_id").orderBy(*order))
    return _parsed(replies).where("ok").withColumn("place", place).where("place = 1").drop("place")


def with_model_fields(silver: DataFrame, replies: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Silver with the fields that a chat model has found, and its own where the model gave none.

    An empty list counts as given.  Technologies that the dictionary knows get its names.
    ``from_model`` tells whether a post has a reply, ``place`` is the location that it names.
    """
    latest = latest_replies(replies).join(silver.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    names = latest.select("post_id", F.explode("tech_stack").alias("name"))
    known = dictionary.select(F.col("alias").alias("lowered"), "standard_name")
    named = names.withColumn("lowered", F.lower("name")).join(known, "lowered", "left")
    techs = named.groupBy("post_id").agg(F.array_sort(F.collect_set(F.coalesce("standard_name", "name"))).alias("named"))
    given = latest.join(techs, "post_id", "left").select(
        F.col("post_id").alias("id"),
        F.lit(True).alias("from_model"),
        F.struct(
            "company", "roles", F.col("location").alias("place"),
            F.when(F.col("tech_stack").isNotNull(), F.coalesce("named", F.array().cast("array<string>"))).alias("tech_stack"),
        ).alias("reply"),
    )
    roles, paid = F.coalesce("reply.roles", "roles"), pay(F.col("text"))
    return silver.join(given, "id", "left").select(
        "id",
        "run_date",
        F.coalesce("from_model", F.lit(False)).alias("from_model"),
        F.coalesce("reply.company", "company").alias("company"),
        "location",
        F.col("reply.place").alias("place"),
        roles.alias("roles"),
        seniority(roles).alias("seniority"),
        F.coalesce("reply.tech_stack", "tech_stack").alias("tech_stack"),
        *[paid[name].alias(name) for name in ("currency", "pay_min", "pay_max", "period")],
    )


UNPAIRED = re.compile("[\ud800-\udfff]")

_PARSED_SCHEMA = (
    "reply_id bigint, post_id string, reply string, error string, model string, requested_at timestamp, bare boolean, ok boolean, roles array<string>, "
    "tech_stack array<string>, location string, company string, roles_category array<string>, parse_error string"
)


def _string_list(value):
    if isinstance(value, list) and all(isinstance(v, str) for v in value):
        return [_string(v) for v in value]
    return None


def _string(value):
    """A string with unpaired surrogates, which no stored text can hold, as U+FFFD."""
    return UNPAIRED.sub("\ufffd", value) if isinstance(value, str) else None


def _no_constant(name):
    raise ValueError(f"{name} is not JSON")


def reply_payload(reply: str) -> str:
    """The JSON text of a reply: trimmed, a code fence removed, else any prose before the first '{' dropped."""
    text = reply.strip()
    if text.startswith("```"):
        newline = text.find("\n")
        text = "" if newline < 0 else text[newline + 1 :]
        *lines, last = text.rstrip().split("\n")
        return "\n".join(lines if last.strip() == "```" else [*lines, last]).strip()
    brace = text.find("{")
    return text[brace:] if brace > 0 else text


def _parse_one(reply):
    if not isinstance(reply, str):
        return None, "no reply"
    payload = reply_payload(reply)
    if not payload:
        return None, "empty reply"
    try:
        obj = json.loads(payload, parse_constant=_no_constant)
    except (ValueError, RecursionError) as err:
        return None, f"invalid JSON: {err}"
    if not isinstance(obj, dict):
        return None, "reply is not a JSON object"
    return obj, None


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {k: [] for k in ("bare", "ok", "roles", "tech_stack", "location", "company", "roles_category", "parse_error")}
        for reply in batch["reply"]:
            obj, err = _parse_one(reply)
            ok = obj is not None
            out["bare"].append(ok and reply_payload(reply) == reply.strip())
            obj = obj or {}
            out["ok"].append(ok)
            out["roles"].append(_string_list(obj.get("roles")))
            out["tech_stack"].append(_string_list(obj.get("tech_stack")))
            out["location"].append(_string(obj.get("location")))
            out["company"].append(_string(obj.get("company")))
            out["roles_category"].append(_string_list(obj.get("roles_category")))
            out["parse_error"].append(err)
        yield pd.DataFrame(
            {
                "reply_id": batch["reply_id"],
                "post_id": batch["post_id"],
                "reply": batch["reply"],
                "error": batch["error"],
                "model": batch["model"],
                "requested_at": batch["requested_at"],
                **out,
            }
        )


__all__ = ["PROMPT", "MODEL_REPLY", "ask_model", "audit_models", "latest_replies", "parse_replies", "with_model_fields"]
