"""Chat formatting: messages, templates and rendered text.

A template is one row of the chat_templates table (bos, turn_open, turn_close, user_role,
model_role). A turn renders as turn_open + role + LF + content + turn_close, a conversation as
bos followed by its turns. Rendering is a ``transform`` + ``array_join`` over the messages
array, so it stays in the JVM and in whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tuneval.functions.text import LF, strip_ws

DEFAULT_TEMPLATE = "pipe_turn"
# The system prompt all stages put before each question.
DEFAULT_SYSTEM_PROMPT = ("You are a car repair assistant. Answer briefly and precisely about parts, "
                         "diagnosis and procedure.")
USER, MODEL, SYSTEM, ASSISTANT = "user", "model", "system", "assistant"

# Turn-marker families a fine-tuning loss mask can locate, tested in this order:
# (family, instruction marker, response marker).
MARKER_FAMILIES = (
    ("turn", "<|turn>user\n", "<|turn>model\n"),
    ("start_of_turn", "<start_of_turn>user\n", "<start_of_turn>model\n"),
)
UNKNOWN_FAMILY = "unknown"

TEMPLATE_FIELDS = ("bos", "turn_open", "turn_close", "user_role", "model_role")


def with_template(df: DataFrame, chat_templates: DataFrame, template: str) -> DataFrame:
    """Attach the fields of one named template to every row (a one-row broadcast)."""
    if chat_templates.where(F.col("template") == template).isEmpty():
        raise ValueError(f"there is no chat template named {template!r}")
    tpl = chat_templates.where(F.col("template") == template).select(*TEMPLATE_FIELDS).limit(1)
    return df.crossJoin(F.broadcast(tpl))


def user_content(question: Column, system_prompt: str) -> Column:
    """The user turn: the stripped system prompt, a blank line, the stripped question."""
    return F.concat(F.lit(system_prompt.strip() + LF + LF), strip_ws(question))


def role_name(role: Column) -> Column:
    """The template's name for a message role: user_role, model_role, or the role itself."""
    return (F.when(role == USER, F.col("user_role"))
            .when(role == MODEL, F.col("model_role")).otherwise(role))


def render_turn(role_label: Column, content: Column, field: Callable[[str], Column] = F.col) -> Column:
    """One turn; ``field`` gives the template's fields by name."""
    return F.concat(field("turn_open"), role_label, F.lit(LF), content, field("turn_close"))


def generation_prompt(field: Callable[[str], Column] = F.col) -> Column:
    return F.concat(field("turn_open"), field("model_role"), F.lit(LF))


def render_messages(messages: Column, add_generation_prompt: bool = False) -> Column:
    """bos + every message rendered as a turn (+ an open model turn when asked); a null role or content is empty."""
    turns = F.array_join(F.transform(messages, lambda m: render_turn(F.coalesce(role_name(m["role"]), F.lit("")), F.coalesce(m["content"], F.lit("")))), "")
    parts = [F.col("bos"), turns]
    if add_generation_prompt:
        parts.append(generation_prompt())
    return F.concat(*parts)


def prompt_text(question: Column, system_prompt: str, field: Callable[[str], Column] = F.col) -> Column:
    """bos + the user turn + an open model turn: what a model answers."""
    return F.concat(field("bos"), render_turn(field("user_role"), user_content(question, system_prompt), field),
                    generation_prompt(field))


def training_text(question: Column, answer: Column, system_prompt: str) -> Column:
    """The prompt followed by the stripped answer and the closing marker."""
    return F.concat(prompt_text(question, system_prompt), strip_ws(answer), F.col("turn_close"))


def marker_family(text: Column) -> Column:
    """Which known turn-marker family a rendered text uses ('unknown' if none)."""
    out = F.lit(UNKNOWN_FAMILY)
    for family, instruction, _ in reversed(MARKER_FAMILIES):
        out = F.when(text.contains(instruction.rstrip(LF)), F.lit(family)).otherwise(out)
    return out


def family_markers(family: Column) -> tuple[Column, Column]:
    """(instruction_part, response_part) for a family; null for an unknown one."""
    instruction = F.lit(None).cast("string")
    response = F.lit(None).cast("string")
    for name, ins, res in reversed(MARKER_FAMILIES):
        instruction = F.when(family == name, F.lit(ins)).otherwise(instruction)
        response = F.when(family == name, F.lit(res)).otherwise(response)
    return instruction, response


def normalize_conversations(conversations: DataFrame, system_prompt: str = DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Stored turns -> one user/model message list per conversation.

    Turns are ordered by turn number (a missing number sorts last), then role and text.
    System texts (joined by a blank line, in turn order; the default prompt when there are
    none) go before the first user turn's text; 'assistant' becomes 'model'; other roles stay.
    Every row is a turn of its own, also one that repeats another. A conversation's turns are collected together: one
    conversation is bounded, so this never gathers an unbounded group.
    """
    order = F.struct(F.col("turn").isNull().alias("t0"), "turn", F.col("role").isNull().alias("r0"), "role",
                     F.col("text").isNull().alias("x0"), "text")
    turns = (conversations.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(order)).alias("turns")))

    def is_system(x: Column) -> Column:
        return x["role"].eqNullSafe(F.lit(SYSTEM))

    system_texts = F.filter(F.transform(F.filter("turns", is_system), lambda x: x["text"]), lambda t: t.isNotNull())
    prefix = F.when(F.size(system_texts) > 0, F.array_join(system_texts, LF + LF)).otherwise(F.lit(system_prompt))
    rest = F.filter("turns", lambda x: ~is_system(x))
    first_user = F.array_position(F.transform("_rest", lambda x: x["role"].eqNullSafe(F.lit(USER))), True)
    messages = F.transform("_rest", lambda x, i: F.struct(
        F.when(x["role"].eqNullSafe(F.lit(ASSISTANT)), F.lit(MODEL)).otherwise(x["role"]).alias("role"),
        F.when(i + 1 == F.col("_first_user"), F.concat(F.col("_prefix"), F.lit(LF + LF), F.coalesce(x["text"], F.lit(""))))
        .otherwise(x["text"]).alias("content")))
    return (turns.select("conv_id", rest.alias("_rest"), prefix.alias("_prefix"))
            .withColumn("_first_user", first_user)
            .where(F.col("_first_user") > 0)
            .select("conv_id", messages.alias("messages")))
