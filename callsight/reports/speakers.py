"""Speaker reports: talk time, interruptions and swapped channel detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsight.functions.values import is_provider, speaker_role
from callsight.operators.groups import GroupOps, apply_per_group
from callsight.operators.probes import LOUDNESS
from callsight.operators.spans import SPAN_KEY, extract_chunked_span_features, with_span
from callsight.settings import DEFAULT_AUDIO, AudioSettings
from callsight.sources.shared import checkpoint

CALL_KEY = "audio_filename"

# Above this value, a double cannot represent every whole millisecond exactly.
_MAX_MILLISECONDS = 2**53


def talk_time(segments: DataFrame) -> DataFrame:
    """Compute each party's talk time and interruptions, plus overlap and silence, per call.

    Overlapping and duplicate segments count once. A sweep line avoids a self-join: start and end
    events are ordered in whole milliseconds, and running totals track who is speaking.
    A party interrupts by starting while the other speaks; simultaneous starts count as a provider
    interruption. Speech before time 0 and segments with a null file name or invalid time are excluded.
    """
    start = _to_milliseconds("start_sec")
    end = _to_milliseconds("end_sec")
    delta = F.col("step")
    boundaries = F.create_map(F.lit(1), start, F.lit(-1), end)
    party_filters = {"provider": F.col("by_provider"), "patient": ~F.col("by_provider")}

    def sum_active_seconds(n_active: Column, condition: Column) -> Column:
        """Return the duration of the merged intervals: the sum of their ends minus their starts."""
        is_boundary = condition & (F.least(n_active, n_active + delta) == 0)
        signed_time = (
            F.when(is_boundary, -delta * F.col("time")).otherwise(0).cast("decimal(19)")
        )
        return F.sum(signed_time).cast("long") / 1000

    def count_interruptions(party: str, other_party: str) -> Column:
        return F.count_if(
            party_filters[party] & (F.col(party) == 0) & (F.col(other_party) > 0)
        )

    def compute_talk_time(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        events = df.select(
            CALL_KEY,
            is_provider().alias("by_provider"),
            F.explode(boundaries).alias("step", "time"),
        )
        for party, is_party in party_filters.items():
            party_delta = delta * is_party.cast("int")
            events = group_ops.running_total(
                events, ["time", "step", "by_provider"], party_delta
            )
            events = events.withColumnRenamed("before", party).drop("total")
        provider_sec, patient_sec = (
            sum_active_seconds(F.col(party), is_party)
            for party, is_party in party_filters.items()
        )
        speech_sec = sum_active_seconds(
            F.col("provider") + F.col("patient"), F.lit(True)
        )
        return events.groupBy(CALL_KEY).agg(
            provider_sec.alias("provider_sec"),
            patient_sec.alias("patient_sec"),
            F.round(provider_sec + patient_sec - speech_sec, 3).alias("overlap_sec"),
            F.round((F.max("time") - F.min("time")) / 1000 - speech_sec, 3).alias(
                "silence_sec"
            ),
            count_interruptions("provider", "patient").alias("n_provider_cut_ins"),
            count_interruptions("patient", "provider").alias("n_patient_cut_ins"),
        )

    valid_segments = segments.filter(
        F.isnotnull(CALL_KEY) & speaker_role().isNotNull() & (start < end)
    )
    return apply_per_group(valid_segments, CALL_KEY, compute_talk_time)


def channel_check(
    segments: DataFrame, recordings: DataFrame, settings: AudioSettings = DEFAULT_AUDIO
) -> DataFrame:
    """Count segments per stereo recording by whether the speaker's or the other channel is louder.

    The audio job reads only the speaker's own channel, so in a ``swapped`` recording each party
    is assigned the other's emotions. All distinct segments that have samples are compared.
    """
    spans = with_span(segments.filter(speaker_role().isNotNull())).filter(
        "n_samples > 0"
    )
    spans = checkpoint(spans.select(SPAN_KEY).distinct())
    join_keys = [CALL_KEY, "first_sample", "stop_sample"]
    channel_spans = spans.withColumn("side", F.explode(F.lit([0, 1])))
    sign = 1 - 2 * F.col("side")
    energy = F.col("rms") ** 2 * F.col("n_samples")
    energy_diffs = (
        extract_chunked_span_features(channel_spans, recordings, LOUDNESS, settings)
        .groupBy(*join_keys, "n_pieces", "offset")
        .agg(
            F.sum(sign * energy).alias("lead"),
            (F.max("channel") == 1).alias("is_stereo"),
        )
        .filter("is_stereo")
        .groupBy(*join_keys, "n_pieces")
        .agg(F.sum("lead").alias("lead"), F.count("*").alias("n_found"))
        .filter("n_found = n_pieces")
    )
    compared = spans.join(energy_diffs, join_keys).withColumn(
        "lead", sign * F.col("lead")
    )
    n_own_louder = F.count_if(F.col("lead") > 0)
    n_other_louder = F.count_if(F.col("lead") < 0)
    return compared.groupBy(CALL_KEY).agg(
        F.count("*").alias("n_compared"),
        n_own_louder.alias("n_own_louder"),
        n_other_louder.alias("n_other_louder"),
        (n_other_louder > n_own_louder).alias("swapped"),
    )


def _to_milliseconds(seconds_col: str) -> Column:
    time_ms = F.col(seconds_col) * 1000
    return F.when(
        F.abs(time_ms) < _MAX_MILLISECONDS, F.greatest(F.floor(time_ms + 0.5), F.lit(0))
    )
