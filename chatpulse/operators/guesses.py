"""Which game a channel plays, guessed from the words of its chat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words of the whole chat that each game's own words are mixed with, so that a
#: word new to a game is rare in it and not impossible.
MIXED_IN = 1000


def guess_games(chat: DataFrame, known: DataFrame, mixed_in: int = MIXED_IN) -> DataFrame:
    """(channel, game_id, probability) for every channel of chat(channel, word, n),
    learned from known(game_id, word, n).

    A naive Bayes classifier: a game's chance of a word is its share of the game's
    words, mixed with the word's share of all words. So a word that only one game
    uses always speaks for that game, however much is said in others. The
    probability compares the games that share a word with the channel. A channel
    that shares none gets the game with most chat, at one part in the number of games."""
    pairs = known.groupBy("game_id", "word").agg(F.sum("n").alias("c"))
    games = pairs.groupBy("game_id").agg(F.sum("c").alias("total"))
    everywhere = pairs.groupBy("word").agg(F.sum("c").alias("all"))
    said = games.agg(F.sum("total")).scalar()
    gains = pairs.join(everywhere, "word").select("game_id", "word", F.log1p(F.col("c") * said / (F.col("all") * mixed_in)).alias("gain"))
    lengths = chat.join(everywhere, "word", "left").groupBy("channel").agg(F.sum(F.when(F.col("all").isNotNull(), F.col("n")).otherwise(0)).alias("words"))
    fits = chat.join(gains, "word").groupBy("channel", "game_id").agg(F.sum(F.col("n") * F.col("gain")).alias("gain"))
    score = F.col("gain") - F.col("words") * F.log(F.col("total") + mixed_in)
    scored = fits.join(games, "game_id").join(lengths, "channel").select("channel", "game_id", score.alias("score"))
    whole = Window.partitionBy("channel")
    likely = scored.withColumn("under", F.exp(F.col("score") - F.max("score").over(whole)))
    best = likely.withColumn("probability", F.col("under") / F.sum("under").over(whole)).groupBy("channel").agg(
        F.max(F.struct("score", "game_id", "probability")).alias("best"))
    usual = games.agg(F.max(F.struct("total", "game_id"))["game_id"].alias("usual"), (1 / F.count(F.lit(1))).alias("chance"))
    found = lengths.join(best, "channel", "left").select(
        "channel", F.coalesce("best.game_id", usual.select("usual").scalar()).alias("game_id"),
        F.coalesce("best.probability", usual.select("chance").scalar()).alias("probability"))
    return found.where(F.col("game_id").isNotNull())


def share_guessed_right(known: DataFrame, parts: int = 10) -> DataFrame:
    """(channels, right): how many channels of known(channel, game_id, word, n) were
    held out, one in `parts`, and the share of them whose guess, learned from
    the others, is a game they were listed with."""
    held_out = F.crc32(F.col("channel").cast("binary")) % parts == 0
    chat = known.where(held_out).groupBy("channel", "word").agg(F.sum("n").alias("n"))
    guesses = guess_games(chat, known.where(~held_out))
    listed = known.where(held_out).select("channel", "game_id", F.lit(1).alias("hit")).distinct()
    return guesses.join(listed, ["channel", "game_id"], "left").agg(
        F.count(F.lit(1)).alias("channels"), (F.count("hit") / F.count(F.lit(1))).alias("right"))
