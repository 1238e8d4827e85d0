"""Chat formatting with typed content parts, in built-in functions only.

A turn is written as `<|im_start|>role\\ncontent<|im_end|>\\n`. Every control string starts with `<|`,
and `escape` keeps that pair out of roles and texts, so no input can forge a turn or a placeholder.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfmile.llm.expressions import let
from halfmile.llm.rows import with_group_rank, split_by_group_size

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ROLE_LINE_FEED = "<|lf|>"
PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


def escape(text: Column) -> Column:
    """Put a backslash after each `<` that stands before `|`, a backslash or the end of the text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_parts(text: Column) -> Column:
    """The `parts` of a turn that has nothing but a text."""
    return F.array(F.from_json(F.lit('{"type": "text"}'), PART).withField("text", text))


@dataclass(frozen=True)
class PartVisitor:
    """Says what each type of content part puts into a conversation, and how many tokens it expands to.

    Subclass it for another model: a method `visit_<type>` takes a `PART` and returns a `piece`.
    An attachment whose measures are missing or negative has a null token count.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """A part without a type is text. One of an unknown type is kept as the attachment 'unknown'."""
        kind = F.coalesce(part["type"], F.lit("text"))
        methods = {
            name.removeprefix("visit_"): getattr(self, name)
            for name in dir(self)
            if name.startswith("visit_")
        }
        known = (F.when(kind == name, method(part)) for name, method in methods.items())
        return F.coalesce(*known, self.piece(attachment="unknown", uri=part["uri"]))

    def visit_text(self, part: Column) -> Column:
        return self.piece(text=escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        across, down = (
            _safe_ceil(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return self.piece(attachment="image", uri=part["uri"], tokens=across * down)

    def visit_audio(self, part: Column) -> Column:
        tokens = _safe_ceil(part["seconds"] * self.audio_tokens_per_second)
        return self.piece(attachment="audio", uri=part["uri"], tokens=tokens)

    def visit_document(self, part: Column) -> Column:
        """The placeholder of its pages, followed by any text that was extracted from them."""
        tokens = _safe_ceil(part["pages"]) * self.tokens_per_page
        return self.piece(
            text=escape(part["text"]),
            attachment="document",
            uri=part["uri"],
            tokens=tokens,
        )

    @staticmethod
    def piece(
        text: Column | str = "",
        attachment: str | None = None,
        uri: Column | None = None,
        tokens: Column | None = None,
    ) -> Column:
        """Finished `text`, after a placeholder if `attachment` names a kind."""
        return F.struct(
            F.lit(text).alias("text"),
            F.lit(attachment).cast("string").alias("kind"),
            F.lit(uri).cast("string").alias("uri"),
            F.lit(tokens).cast("long").alias("tokens"),
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int | None = None,
) -> DataFrame:
    """Flatten turns (`conv_id`, `turn`, `role`, an array of `parts`) into training texts.

    Gives a row per `conv_id`. Where one might be too long for a task, set `segment_turns`: a conversation
    with more turns than that is then cut after every so many, whatever their numbers, into rows with a
    `segment` from 0. Joined in order they are its text exactly, placeholders included. A row has:

    - `whole`, if it is its conversation's only segment;
    - `n_turns` and the formatted `text`;
    - `loss_spans`, the texts of `trained_role` without markers or placeholders: `start` (from 0) and
      `length` in code points, `byte_start` and `byte_length` in UTF-8;
    - `attachments` in order: `placeholder` (such as `<|image_1|>`), its `start`, `kind`, `uri`, `tokens`;
    - `attachment_tokens`, the sum of the token counts that are known.

    Null roles, texts and lists of parts are empty, and no text is shortened. Null ids make one
    conversation, and null turn numbers come last. Rows that tie on `turn` are all kept, in the order of
    their roles and parts. Other columns are ignored, whatever they are called, and an empty table gives no rows.
    """
    if segment_turns is not None and segment_turns < 1:
        raise ValueError("A segment has at least one turn")
    segment = Window.partitionBy("conv_id", "segment").orderBy(*_turn_order())
    numbered = _assign_segments(turns, visitor, segment_turns).withColumn(
        "turn_no", F.row_number().over(segment)
    )
    heading = F.concat(
        F.lit(TURN_START),
        F.regexp_replace(escape(F.col("role")), "\n", ROLE_LINE_FEED),
        F.lit("\n"),
    )
    pieces = F.concat(
        F.array(visitor.piece(heading)),
        F.transform("parts", visitor.visit),
        F.array(visitor.piece(TURN_END)),
    )
    flat = numbered.select(
        *("conv_id", "segment", "whole", "attached_before", "turn_no"),
        F.when(F.col("role") == trained_role, F.size("parts"))
        .otherwise(0)
        .alias("trained_parts"),
        F.posexplode(pieces).alias("part_no", "piece"),
    )
    return _assemble(flat.select("*", "piece.*").drop("piece"))


def parse_turns(text: Column) -> Column:
    """Read a formatted text back into its turns (`role`, `text`), unescaped. Placeholders stay in the text."""

    def turn(fields: Column) -> Column:
        role = F.replace(fields[0], F.lit(ROLE_LINE_FEED), F.lit("\n"))
        content = F.replace(fields[1], F.lit(TURN_END), F.lit(""))
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    written = F.filter(F.split(text, rf"\Q{TURN_START}\E"), lambda _, i: i > 0)
    return F.transform(F.transform(written, lambda one: F.split(one, "\n", 2)), turn)


def trained_text(text: Column, loss_spans: Column) -> Column:
    """Everything under the loss mask, unescaped and joined with nothing between."""

    def cut(data: Column) -> Column:
        def under(span: Column) -> Column:
            return unescape(
                F.substring(data, span["byte_start"] + 1, span["byte_length"]).cast(
                    "string"
                )
            )

        return F.array_join(F.transform(loss_spans, under), "")

    return let(text.cast("binary"), cut)


def _safe_ceil(amount: Column) -> Column:
    return F.when(amount.between(0, 2**31), F.ceil(amount))


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("parts")]


def _assign_segments(
    turns: DataFrame, visitor: PartVisitor, segment_turns: int | None
) -> DataFrame:
    """Give each turn its `segment`, and the number of attachments in the segments before it."""
    rows = turns.selectExpr(
        "conv_id",
        "struct(conv_id) AS conversation",
        "turn",
        "nvl(role, '') AS role",
        "nvl(parts, array()) AS parts",
    )
    short, long = (
        split_by_group_size(rows, "conversation", segment_turns)
        if segment_turns
        else (rows, None)
    )
    whole = short.selectExpr(
        "*", "0L AS segment", "true AS whole", "0L AS attached_before"
    )
    if long is None:
        return whole
    key = ["conversation", "segment"]
    cut = with_group_rank(long, "conversation", _turn_order()).selectExpr(
        "*", f"rank div {segment_turns} AS segment"
    )
    attached = F.size(
        F.filter("parts", lambda part: visitor.visit(part)["kind"].isNotNull())
    )
    before = F.sum("attached").over(
        Window.partitionBy("conversation").orderBy("segment")
    ) - F.col("attached")
    offsets = (
        cut.groupBy(*key)
        .agg(F.sum(attached).alias("attached"))
        .withColumn("attached_before", before)
    )
    segments = cut.join(offsets.hint("merge"), key).withColumn("whole", F.lit(False))
    return whole.unionByName(segments.select(whole.columns))


def _assemble(pieces: DataFrame) -> DataFrame:
    """Number the placeholders, place every piece, and join them. All of it stays in the turns' partitions."""
    order = Window.partitionBy("conv_id", "segment").orderBy("turn_no", "part_no")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    number = F.col("attached_before") + F.count("kind").over(so_far)
    placeholder = F.concat(
        F.lit("<|"), "kind", F.lit("_"), number.cast("string"), F.lit("|>")
    )
    written = pieces.withColumn("placeholder", placeholder)
    written = written.withColumn("written", F.concat_ws("", "placeholder", "text"))
    ends = {"char_end": F.length("written"), "byte_end": F.octet_length("written")}
    placed = written.withColumns(
        {name: F.sum(length).over(so_far).cast("int") for name, length in ends.items()}
    )

    def in_order(value: str, condition: str = "true") -> Column:
        numbered = F.expr(
            f"IF({condition}, struct(turn_no, part_no, {value} AS item), NULL)"
        )
        return F.sort_array(F.collect_list(numbered))["item"]

    span = """struct(
        char_end - length(text) AS start, length(text) AS length,
        byte_end - octet_length(text) AS byte_start, octet_length(text) AS byte_length)"""
    attachment = (
        "struct(placeholder, char_end - length(written) AS start, kind, uri, tokens)"
    )
    return placed.groupBy("conv_id", "segment", "whole").agg(
        F.max("turn_no").cast("long").alias("n_turns"),
        F.array_join(in_order("written"), "").alias("text"),
        in_order(span, "part_no BETWEEN 1 AND trained_parts AND text != ''").alias(
            "loss_spans"
        ),
        in_order(attachment, "kind IS NOT NULL").alias("attachments"),
        F.coalesce(F.sum("tokens"), F.lit(0)).alias("attachment_tokens"),
    )
