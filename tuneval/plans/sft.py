"""Fine-tuning data: chat messages, rendered text, prompts, shuffle, step counts, losses.

All text work is JVM expressions over whole tables. The one per-conversation gather
(normalize_roles) is bounded by a conversation's length; everything else is row-wise,
a keyed aggregate, or a distributed rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tuneval.backends.tokenizer import TokenizerSpec
from tuneval.functions.keys import DEFAULT_SEED
from tuneval.functions.numeric import ceil_div
from tuneval.functions.text import has_text, strip_ws
from tuneval.operators import chat
from tuneval.operators.dedupe import drop_copies
from tuneval.operators.tokens import DEFAULT_MAX_LEN, IGNORE_LABEL, mask_labels, response_cut_off, tokenize
from tuneval.operators.datasets import GOLDEN, TRAIN
from tuneval.plans.intake import split_rows, shuffle_positions, valid_sft_rows
from tuneval.session import work_dir
from tuneval.sources.tables import Tables

EPOCHS = 1
BATCH_SIZE = 4
GRAD_ACCUMULATION = 4
WARMUP_PERCENT = 3
CHARS_PER_TOKEN = 4


def to_messages(spark: SparkSession, root: str, system_prompt: str = chat.DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Valid train and validation rows as a user turn (system prompt + question) and a model turn."""
    rows = valid_sft_rows(Tables(spark, root).qa_rows)
    messages = F.array(
        F.struct(F.lit(chat.USER).alias("role"), chat.user_content(F.col("question"), system_prompt).alias("content")),
        F.struct(F.lit(chat.MODEL).alias("role"), strip_ws("answer").alias("content")))
    return rows.select("row_id", "split", messages.alias("messages"))


def normalize_roles(spark: SparkSession, root: str, system_prompt: str = chat.DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Stored conversations in the user/model format, system text folded into the first user turn."""
    return chat.normalize_conversations(Tables(spark, root).conversations, system_prompt)


def render_chat(spark: SparkSession, root: str, template: str = chat.DEFAULT_TEMPLATE,
                add_generation_prompt: bool = False,
                system_prompt: str = chat.DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Each normalised conversation flattened into one chat-template string."""
    t = Tables(spark, root)
    msgs = chat.normalize_conversations(t.conversations, system_prompt)
    return (chat.with_template(msgs, t.chat_templates, template)
            .select("conv_id", chat.render_messages(F.col("messages"), add_generation_prompt).alias("text")))


def detect_template(spark: SparkSession, root: str) -> DataFrame:
    """Per template: its turn-marker family and the instruction and response markers."""
    tpl = Tables(spark, root).chat_templates
    probe = F.array(F.struct(F.lit(chat.USER).alias("role"), F.lit("q").alias("content")),
                    F.struct(F.lit(chat.MODEL).alias("role"), F.lit("a").alias("content")))
    family = chat.marker_family(chat.render_messages(probe))
    rendered = tpl.select("template", family.alias("family"))
    instruction, response = chat.family_markers(F.col("family"))
    return rendered.select("template", "family", instruction.alias("instruction_part"),
                           response.alias("response_part"))


def build_prompts(spark: SparkSession, root: str, template: str = chat.DEFAULT_TEMPLATE,
                  system_prompt: str = chat.DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Each golden question rendered as a generation prompt with an open model turn."""
    t = Tables(spark, root)
    golden = split_rows(t.qa_rows.select("row_id", "split", "question"), GOLDEN).where(has_text("question"))
    return (chat.with_template(golden, t.chat_templates, template)
            .select("row_id", chat.prompt_text(F.col("question"), system_prompt).alias("prompt")))


def train_positions(qa_rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each valid train row's seeded position within its dataset. Only ids are sorted, no texts."""
    valid = has_text("question") & has_text("answer")
    train = drop_copies(qa_rows.where((F.col("split") == TRAIN) & valid).select("row_id", "dataset"))
    return shuffle_positions(train, seed).select("row_id", "position")


def sft_text(qa_rows: DataFrame, chat_templates: DataFrame, template: str = chat.DEFAULT_TEMPLATE,
             system_prompt: str = chat.DEFAULT_SYSTEM_PROMPT, seed: int = DEFAULT_SEED) -> DataFrame:
    """Valid train and validation rows as training text, train rows with a seeded position."""
    rows = valid_sft_rows(qa_rows)
    rendered = chat.with_template(rows, chat_templates, template).select(
        "row_id", "dataset", "split",
        chat.training_text(F.col("question"), F.col("answer"), system_prompt).alias("text"))
    return (rendered.join(train_positions(qa_rows, seed), "row_id", "left")
            .select("row_id", "dataset", "split", "text", "position"))


def write_sft_text(df: DataFrame, out: str) -> DataFrame:
    """Write training text partitioned by split and return what was written."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split").parquet(out)
    back = df.sparkSession.read.schema(df.schema).parquet(out)
    return back.select(*df.columns)


def render_sft_text(spark: SparkSession, root: str, template: str = chat.DEFAULT_TEMPLATE,
                    system_prompt: str = chat.DEFAULT_SYSTEM_PROMPT, out: str | None = None) -> DataFrame:
    """Valid train and validation rows rendered for one template, written by split."""
    t = Tables(spark, root)
    text = sft_text(t.qa_rows, t.chat_templates, template, system_prompt)
    return write_sft_text(text, out or work_dir(spark, "render_sft_text", root))


def training_plan(spark: SparkSession, root: str, epochs: int = EPOCHS, batch: int = BATCH_SIZE,
                  accumulation: int = GRAD_ACCUMULATION, warmup_percent: int = WARMUP_PERCENT) -> DataFrame:
    """Per dataset: valid training rows, optimisation steps for the epochs, and warm-up steps."""
    train = split_rows(Tables(spark, root).qa_rows.select("row_id", "dataset", "split", "question", "answer"),
                        TRAIN)
    counts = train.groupBy("dataset").agg(
        F.count_if(has_text("question") & has_text("answer")).alias("n_rows"))
    total = ceil_div(F.col("n_rows") * F.lit(epochs), F.lit(batch * accumulation))
    warmup = ceil_div(F.col("total_steps") * F.lit(warmup_percent), F.lit(100))
    return (counts.withColumn("total_steps", total).withColumn("warmup_steps", warmup)
            .select("dataset", "n_rows", "total_steps", "warmup_steps"))


def check_prompt_format(spark: SparkSession, root: str, system_prompt: str = chat.DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Which template each generation prompt follows to the letter; a tuned model answers others worse."""
    t = Tables(spark, root)
    prompts = drop_copies(t.context_generations.select("run_id", "row_id", "prompt"))
    questions = drop_copies(t.qa_rows.select("row_id", "question")).where(has_text("question"))
    templates = t.chat_templates.agg(F.collect_set(F.struct("template", *chat.TEMPLATE_FIELDS)).alias("templates"))
    fits = lambda tpl: F.col("prompt") == chat.prompt_text(F.col("question"), system_prompt, lambda name: tpl[name])
    template = F.array_min(F.transform("templates", lambda tpl: F.when(fits(tpl), tpl["template"])))
    return (prompts.join(questions, "row_id", "left").crossJoin(F.broadcast(templates))
            .select("run_id", "row_id", "prompt", template.alias("template"))
            .withColumn("matches", F.col("template").isNotNull()))


def checkpoint_losses(token_losses: DataFrame) -> DataFrame:
    """Per run and checkpoint step: token-weighted loss over response tokens, tokens and rows."""
    pairs = F.arrays_zip(F.col("loss").alias("l"), F.col("mask").alias("m"))
    counted = F.filter(pairs, lambda p: F.coalesce(p["m"], F.lit(False)) & p["l"].isNotNull())
    # Copies go after each row is down to two numbers, so no token array is moved.
    per_row = drop_copies(token_losses.select(
        "run_id", "step", "row_id",
        F.size(counted).cast("long").alias("n"),
        F.aggregate(counted, F.lit(0.0), lambda acc, p: acc + p["l"]).alias("s")))
    out = per_row.groupBy("run_id", "step").agg(
        F.sum("s").alias("loss_sum"), F.sum("n").alias("n_tokens"), F.count_if(F.col("n") > 0).alias("n_rows"))
    return out.select("run_id", "step",
                      F.when(F.col("n_tokens") > 0, F.col("loss_sum") / F.col("n_tokens")).alias("val_loss"),
                      "n_tokens", "n_rows")


def validation_loss(spark: SparkSession, root: str) -> DataFrame:
    """Token-weighted validation loss on response tokens for each run and checkpoint step."""
    return checkpoint_losses(Tables(spark, root).token_losses)


def best_steps(losses: DataFrame) -> DataFrame:
    """Per run: the step with the lowest validation loss (earlier step on ties)."""
    ok = losses.where(F.col("val_loss").isNotNull())
    return (ok.groupBy("run_id")
            .agg(F.min(F.struct("val_loss", "step")).alias("b"), F.count(F.lit(1)).alias("n_checkpoints"))
            .select("run_id", F.col("b.step").alias("best_step"), F.col("b.val_loss").alias("best_loss"),
                    "n_checkpoints"))


def best_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """For each fine-tuning run, the checkpoint step with the lowest validation loss."""
    return best_steps(checkpoint_losses(Tables(spark, root).token_losses))


BATCH_BLOCK = 800


def plan_batches(rows: DataFrame, batch: int, accumulation: int, block: int) -> DataFrame:
    """Batches of rows with similar ``length``, from rows with a ``position`` within their ``dataset``.

    Rows are sorted by length only within blocks of ``block`` successive positions, so an epoch's order stays
    random and no sort sees more than one block. All blocks but the last are full, which gives their batches' numbers.
    """
    if block % batch:
        raise ValueError(f"a block of {block} rows can't be cut into batches of {batch}")
    in_block = Window.partitionBy("dataset", "block").orderBy(F.col("length").desc(), "position")
    placed = (rows.withColumn("block", F.floor(F.col("position") / block))
              .withColumn("at", (F.row_number().over(in_block) - 1).cast("long"))
              .withColumn("batch", F.col("block") * (block // batch) + F.floor(F.col("at") / batch)))
    longest = F.max("length")
    return (placed.groupBy("dataset", "block", "batch")
            .agg(F.array_sort(F.collect_list(F.struct("at", "row_id")))["row_id"].alias("row_ids"), longest.alias("max_length"),
                 (longest * F.count("*") - F.sum("length")).alias("padding"))
            .select("dataset", "batch", F.floor(F.col("batch") / accumulation).alias("step"), "row_ids", "max_length", "padding"))


def training_batches(spark: SparkSession, root: str, template: str = chat.DEFAULT_TEMPLATE, batch: int = BATCH_SIZE,
                     accumulation: int = GRAD_ACCUMULATION, block: int = BATCH_BLOCK) -> DataFrame:
    """Which training rows go together in each batch and step of an epoch, so that little of a batch is padding."""
    t = Tables(spark, root)
    tokens = F.least(F.floor(F.length("text") / CHARS_PER_TOKEN), F.lit(DEFAULT_MAX_LEN)).cast("long")
    rows = sft_text(t.qa_rows, t.chat_templates, template).where(F.col("split") == TRAIN)
    return plan_batches(rows.select("row_id", "dataset", "position", tokens.alias("length")), batch, accumulation, block)


# ---------------------------------------------------------------- tokens and masks

def _known_family(chat_templates: DataFrame, template: str) -> None:
    """Loss masks need a template whose turn markers are known; reject others up front."""
    probe = F.array(F.struct(F.lit(chat.USER).alias("role"), F.lit("q").alias("content")),
                    F.struct(F.lit(chat.MODEL).alias("role"), F.lit("a").alias("content")))
    row = (chat_templates.where(F.col("template") == template)
           .select(chat.marker_family(chat.render_messages(probe)).alias("family")).first())
    if row is None or row["family"] == chat.UNKNOWN_FAMILY:
        raise ValueError(f"template {template!r} uses no known turn markers; responses cannot be masked")


def tokenize_text(spark: SparkSession, root: str, template: str = chat.DEFAULT_TEMPLATE,
                  spec: TokenizerSpec = TokenizerSpec(), max_len: int = DEFAULT_MAX_LEN,
                  system_prompt: str = chat.DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Training text and generation prompts as token ids (at most ``max_len``) with offsets."""
    t = Tables(spark, root)
    text = chat.with_template(valid_sft_rows(t.qa_rows), t.chat_templates, template).select(
        "row_id", F.lit("text").alias("kind"), chat.training_text(F.col("question"), F.col("answer"), system_prompt).alias("text"))
    golden = split_rows(t.qa_rows.select("row_id", "split", "question"), GOLDEN).where(has_text("question"))
    prompts = chat.with_template(golden, t.chat_templates, template).select(
        "row_id", F.lit("prompt").alias("kind"), chat.prompt_text(F.col("question"), system_prompt).alias("text"))
    return tokenize(text.unionByName(prompts), "text", spec, max_len).drop("text")


def masked_rows(qa_rows: DataFrame, chat_templates: DataFrame, template: str, spec: TokenizerSpec,
                max_len: int, system_prompt: str) -> DataFrame:
    """Training rows with ids and labels: only the model turn (answer and its closing marker) is learned."""
    _known_family(chat_templates, template)
    rows = valid_sft_rows(qa_rows)
    rendered = chat.with_template(rows, chat_templates, template).select(
        "row_id", "dataset", "split",
        F.length(chat.prompt_text(F.col("question"), system_prompt)).alias("response_start"),
        chat.training_text(F.col("question"), F.col("answer"), system_prompt).alias("text"))
    tokens = tokenize(rendered, "text", spec, max_len)
    labelled = tokens.withColumn("labels", mask_labels(F.col("response_start"), F.length("text")))
    return labelled.select(
        "row_id", "dataset", "split", "input_ids", "labels", "n_tokens", "truncated",
        F.size(F.filter("labels", lambda x: x != F.lit(IGNORE_LABEL))).alias("n_response_tokens"),
        response_cut_off().alias("response_cut_off"))


def mask_responses(spark: SparkSession, root: str, template: str = chat.DEFAULT_TEMPLATE,
                   spec: TokenizerSpec = TokenizerSpec(), max_len: int = DEFAULT_MAX_LEN,
                   system_prompt: str = chat.DEFAULT_SYSTEM_PROMPT) -> DataFrame:
    """Labels that keep only model-turn tokens (others get -100); rows whose response was cut off are flagged."""
    t = Tables(spark, root)
    return masked_rows(t.qa_rows, t.chat_templates, template, spec, max_len, system_prompt)


def prepare_sft_data(spark: SparkSession, root: str, template: str = chat.DEFAULT_TEMPLATE,
                     spec: TokenizerSpec = TokenizerSpec(), max_len: int = DEFAULT_MAX_LEN,
                     system_prompt: str = chat.DEFAULT_SYSTEM_PROMPT, out: str | None = None) -> DataFrame:
    """Chat text, seeded shuffle, token ids and response labels for train and validation rows,
    with each dataset's step counts; written by split and read back."""
    t = Tables(spark, root)
    masked = masked_rows(t.qa_rows, t.chat_templates, template, spec, max_len, system_prompt)
    plan = training_plan(spark, root).select("dataset", "total_steps", "warmup_steps")
    table = masked.join(train_positions(t.qa_rows), "row_id", "left").join(F.broadcast(plan), "dataset", "left")
    path = out or work_dir(spark, "sft_data", root)
    table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("split").parquet(path)
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


EVAL_EVERY_STEPS = 5


def finetune_adapters(spark: SparkSession, root: str) -> DataFrame:
    """The data side of adapter training per fine-tuning run: its dataset's training plan, the
    validation-loss checkpoints (every 5 steps) and the best one. The gradient steps themselves
    run in a training framework outside Spark, on the table ``prepare_sft_data`` writes."""
    t = Tables(spark, root)
    plan = training_plan(spark, root)
    best = best_steps(checkpoint_losses(t.token_losses))
    runs = t.runs.where(F.col("kind") == "sft").select("run_id", "dataset", "adapter")
    return (runs.join(plan, "dataset", "left").join(best, "run_id", "left")
            .select("run_id", "dataset", "adapter", F.col("n_rows").alias("n_train_rows"), "total_steps",
                    "warmup_steps", F.lit(EVAL_EVERY_STEPS).alias("eval_every"), "n_checkpoints",
                    "best_step", "best_loss"))
