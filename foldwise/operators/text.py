"""Text cleaning, token filtering, dictionary passes, entities and text statistics.

Everything here is a column expression over one text (regular expressions,
``split``, higher-order array functions), so it runs inside whole-stage code
generation with no Python in the hot path. Table-driven steps (lemmas,
spelling) join token tables instead of shipping dictionaries to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stop list used by token filtering, statistics and n-gram counts.
STOP_WORDS = ["the", "a", "an", "and", "or", "but", "if", "of", "to", "in", "on", "at", "by", "for", "with",
              "from", "is", "are", "was", "were", "be", "been", "it", "this", "that", "these", "those", "i",
              "you", "he", "she", "we", "they", "me", "him", "her", "us", "them", "my", "your", "our",
              "their", "not", "no", "so", "do", "does", "did", "have", "has", "had", "will", "would",
              "can", "could"]

# English contractions and their expansions (fixed dictionary).
CONTRACTIONS = {
    "ain't": "am not / are not / is not / has not / have not", "aren't": "are not / am not",
    "can't": "cannot", "can't've": "cannot have", "'cause": "because", "could've": "could have",
    "couldn't": "could not", "couldn't've": "could not have", "didn't": "did not",
    "doesn't": "does not", "don't": "do not", "hadn't": "had not", "hadn't've": "had not have",
    "hasn't": "has not", "haven't": "have not", "he'd": "he had / he would",
    "he'd've": "he would have", "he'll": "he shall / he will",
    "he'll've": "he shall have / he will have", "he's": "he has / he is", "how'd": "how did",
    "how'd'y": "how do you", "how'll": "how will", "how's": "how has / how is / how does",
    "I'd": "I had / I would", "I'd've": "I would have", "I'll": "I shall / I will",
    "I'll've": "I shall have / I will have", "I'm": "I am", "I've": "I have", "isn't": "is not",
    "it'd": "it had / it would", "it'd've": "it would have", "it'll": "it shall / it will",
    "it'll've": "it shall have / it will have", "it's": "it has / it is", "let's": "let us",
    "ma'am": "madam", "mayn't": "may not", "might've": "might have", "mightn't": "might not",
    "mightn't've": "might not have", "must've": "must have", "mustn't": "must not",
    "mustn't've": "must not have", "needn't": "need not", "needn't've": "need not have",
    "o'clock": "of the clock", "oughtn't": "ought not", "oughtn't've": "ought not have",
    "shan't": "shall not", "sha'n't": "shall not", "shan't've": "shall not have",
    "she'd": "she had / she would", "she'd've": "she would have", "she'll": "she shall / she will",
    "she'll've": "she shall have / she will have", "she's": "she has / she is",
    "should've": "should have", "shouldn't": "should not", "shouldn't've": "should not have",
    "so've": "so have", "so's": "so as / so is", "that'd": "that would / that had",
    "that'd've": "that would have", "that's": "that has / that is",
    "there'd": "there had / there would", "there'd've": "there would have",
    "there's": "there has / there is", "they'd": "they had / they would",
    "they'd've": "they would have", "they'll": "they shall / they will",
    "they'll've": "they shall have / they will have", "they're": "they are",
    "they've": "they have", "to've": "to have", "wasn't": "was not", "we'd": "we had / we would",
    "we'd've": "we would have", "we'll": "we will", "we'll've": "we will have", "we're": "we are",
    "we've": "we have", "weren't": "were not", "what'll": "what shall / what will",
    "what'll've": "what shall have / what will have", "what're": "what are",
    "what's": "what has / what is", "what've": "what have", "when's": "when has / when is",
    "when've": "when have", "where'd": "where did", "where's": "where has / where is",
    "where've": "where have", "who'll": "who shall / who will",
    "who'll've": "who shall have / who will have", "who's": "who has / who is",
    "who've": "who have", "why's": "why has / why is", "why've": "why have",
    "will've": "will have", "won't": "will not", "won't've": "will not have",
    "would've": "would have", "wouldn't": "would not", "wouldn't've": "would not have",
    "y'all": "you all", "y'all'd": "you all would", "y'all'd've": "you all would have",
    "y'all're": "you all are", "y'all've": "you all have", "you'd": "you had / you would",
    "you'd've": "you would have", "you'll": "you shall / you will",
    "you'll've": "you shall have / you will have", "you're": "you are", "you've": "you have",
}

ASCII_PUNCT_CLASS = r"[!-/:-@\[-`{-~]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only (other characters unchanged)."""
    return F.translate(c, UPPER, LOWER)


def normalize_text(text: Column) -> Column:
    """Lower-case, drop non-ASCII and ASCII punctuation, squeeze 3+ repeats to 2, collapse spaces."""
    t = ascii_lower(text)
    t = F.regexp_replace(t, r"[^\x00-\x7F]", "")
    t = F.regexp_replace(t, ASCII_PUNCT_CLASS, "")
    t = F.regexp_replace(t, r"(.)\1{2,}", "$1$1")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


URL_PATTERN = r"(?:https?://|www\.)\S*"


def strip_markup(text: Column) -> dict[str, Column]:
    """Counts on the original text, then tags, entities, URLs, users, IPs and digits masked."""
    num_count = F.coalesce(F.regexp_count(text, F.lit(r"\d+")), F.lit(0)).cast("int")
    url_count = F.coalesce(F.regexp_count(text, F.lit(URL_PATTERN)), F.lit(0)).cast("int")
    t = F.regexp_replace(text, r"<[^>]*>", "")
    t = F.regexp_replace(t, r"&(?:[A-Za-z][A-Za-z0-9]*|#\d+);", "")
    t = F.regexp_replace(t, URL_PATTERN, " <URL> ")
    t = F.regexp_replace(t, r"@\w+", " <USER> ")
    t = F.regexp_replace(t, r"\b\d{1,3}(?:\.\d{1,3}){3}\b", " <IP> ")
    t = F.regexp_replace(t, r"\d+", " <NUM> ")
    return {"masked": t, "num_count": num_count, "url_count": url_count}


def _map_literal(d: dict[str, str]) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def _java_quote(s: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)


def replace_from_dictionary(text: Column, mapping: dict[str, str]) -> Column:
    """Single left-to-right pass replacing dictionary keys (longest key first at each position).

    The text is split on the alternation of keys and the matches are mapped
    back in order, so replacements never feed later matches.
    """
    keys = sorted(mapping, key=lambda k: (-len(k), k))
    pattern = "|".join(_java_quote(k) for k in keys)
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    lookup = _map_literal(mapping)
    mapped = F.transform(found, lambda m: F.coalesce(F.element_at(lookup, m), m))
    tail = F.concat(mapped, F.array(F.lit("")))
    return F.when(text.isNull(), None).otherwise(
        F.array_join(F.zip_with(pieces, tail, lambda a, b: F.concat(a, b)), ""))


def expand_contractions(text: Column) -> Column:
    return replace_from_dictionary(text, CONTRACTIONS)


# Small default dictionaries for the ordered replacement passes; callers pass their own.
DEFAULT_TYPOS = {"teh": "the", "recieve": "receive", "becuase": "because", "wierd": "weird",
                 "goverment": "government", "tommorow": "tomorrow"}
DEFAULT_SLANG = {"u": "you", "ur": "your", "lol": "laughing out loud", "omg": "oh my god",
                 "idk": "i do not know", "thx": "thanks", "pls": "please", "w/": "with"}
DEFAULT_ACRONYMS = {"usa": "united states of america", "uk": "united kingdom", "nyc": "new york city",
                    "fema": "federal emergency management agency", "mh370": "malaysia airlines flight 370"}
DEFAULT_EMOTICONS = {":)": " smile ", ":-)": " smile ", ":(": " sad ", ":-(": " sad ", ":D": " laugh ",
                     ";)": " wink ", "<3": " love "}
DEFAULT_HASHTAGS = {"#wildfire": "wild fire", "#earthquake": "earth quake", "#breakingnews": "breaking news",
                    "#prayfor": "pray for "}


def token_replace(text: Column, mapping: dict[str, str]) -> Column:
    """Replace whole words, in any case; brackets, quotes and sentence marks around a word stay."""
    lookup = _map_literal({k.lower(): v for k, v in mapping.items()})
    edges = r"""^(["'(\[]*)(.*?)([.,;:!?"')\]]*)$"""

    def replaced(token: Column) -> Column:
        word = F.element_at(lookup, F.lower(F.regexp_extract(token, edges, 2)))
        around = F.concat(F.regexp_extract(token, edges, 1), word, F.regexp_extract(token, edges, 3))
        return F.coalesce(F.element_at(lookup, F.lower(token)), around, token)

    return F.array_join(F.transform(F.split(text, r"\s+"), replaced), " ")


def dictionary_replace(text: Column, typos=None, slang=None, acronyms=None, emoticons=None,
                       hashtags=None) -> Column:
    """Ordered passes: emoticons and hashtag splits (substrings), then typos, slang, acronyms (words)."""
    t = replace_from_dictionary(text, emoticons or DEFAULT_EMOTICONS)
    t = replace_from_dictionary(t, hashtags or DEFAULT_HASHTAGS)
    for d in (typos or DEFAULT_TYPOS, slang or DEFAULT_SLANG, acronyms or DEFAULT_ACRONYMS):
        t = token_replace(t, d)
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def filter_tokens(text: Column, stop_words: Sequence[str] = STOP_WORDS, min_len: int = 4) -> dict[str, Column]:
    """Keep whitespace tokens that are purely ASCII letters, at least ``min_len`` long, not stop words."""
    tokens = F.split(F.trim(ascii_lower(text)), r"\s+")
    stops = F.array(*[F.lit(w) for w in stop_words])
    kept = F.filter(tokens, lambda t: t.rlike("^[a-z]+$") & (F.length(t) >= min_len)
                    & ~F.array_contains(stops, t))
    return {"kept": F.array_join(kept, " "), "n_kept": F.size(kept).cast("int")}


def letter_tokens(text: Column) -> Column:
    """Maximal runs of a-z in the ASCII-lower-cased text."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit("([a-z]+)"), 1)


def without_stop_words(tokens: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens, lambda t: ~F.array_contains(stops, t))


def extract_entities(text: Column) -> dict[str, Column]:
    """Hashtags, mentions and links in order (space-joined, 'no' when none) and their counts."""
    out = {}
    for name, pattern in (("hashtags", r"(?U)#(\w+)"), ("mentions", r"(?U)@(\w+)"),
                          ("links", r"(https?://\S+)")):
        found = F.regexp_extract_all(text, F.lit(pattern), 1)
        out[name] = F.when(F.size(found) > 0, F.array_join(found, " ")).otherwise(F.lit("no"))
        out[f"n_{name}"] = F.size(found).cast("int")
    return out


def text_statistics(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> dict[str, Column]:
    """Character, word, stop-word, URL, punctuation, hashtag, mention, capital and line counts."""
    words = F.filter(F.split(F.trim(text), r"\s+"), lambda w: F.length(w) > 0)
    n = F.size(words)
    stops = F.array(*[F.lit(w) for w in stop_words])
    unique = F.size(F.array_distinct(words))
    total_len = F.aggregate(words, F.lit(0), lambda a, w: a + F.length(w))
    return {
        "char_count": F.length(text).cast("int"),
        "word_count": n.cast("int"),
        "unique_word_count": unique.cast("int"),
        "stop_word_count": F.size(F.filter(words, lambda w: F.array_contains(stops, F.lower(w)))).cast("int"),
        "url_count": F.size(F.filter(words, lambda w: w.contains("http"))).cast("int"),
        "punct_count": F.regexp_count(text, F.lit(ASCII_PUNCT_CLASS)).cast("int"),
        "hashtag_count": F.regexp_count(text, F.lit("#")).cast("int"),
        "mention_count": F.regexp_count(text, F.lit("@")).cast("int"),
        "upper_word_count": F.size(F.filter(words, lambda w: w.rlike(r"\p{L}") & ~w.rlike(r"\p{Ll}"))).cast("int"),
        "capital_count": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("int"),
        "line_count": (F.regexp_count(text, F.lit("\n")) + 1).cast("int"),
        "mean_word_length": F.when(n > 0, total_len / n).otherwise(F.lit(0.0)),
        "spam_flag": F.coalesce(unique / n < 0.3, F.lit(False)),
    }


def ngrams(tokens: Column, n: int) -> Column:
    """Consecutive token n-grams joined by one space; none for a text with fewer than ``n`` tokens."""
    if n == 1:
        return tokens
    last = F.size(tokens) - n + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))


def token_table(df: DataFrame, id_col: str, tokens: Column) -> DataFrame:
    """``(id, pos, token)`` for each token occurrence."""
    return df.select(id_col, F.posexplode(tokens).alias("pos", "token"))


def lemmatize(posts: DataFrame, lemmas: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Replace tokens (runs of a-z and apostrophes) by their smallest lemma; keep order.

    Tokens are exploded with positions and joined to the lemma table, then
    regrouped per text in position order.
    """
    tokens = F.regexp_extract_all(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit("([a-z']+)"), 1)
    occ = token_table(posts, id_col, tokens)
    lemma = lemmas.distinct().groupBy(F.col("word").alias("token")).agg(F.min("lemma").alias("lemma"))
    joined = occ.join(lemma, "token", "left").select(
        id_col, "pos", F.coalesce("lemma", "token").alias("out"),
        (F.col("lemma").isNotNull() & (F.col("lemma") != F.col("token"))).cast("int").alias("_chg"))
    per_text = joined.groupBy(id_col).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "out"))), lambda s: s["out"]), " ")
        .alias("lemmas"), F.sum("_chg").cast("int").alias("n_changed"))
    return posts.select(id_col).join(per_text, id_col, "left").select(
        id_col, F.coalesce("lemmas", F.lit("")).alias("lemmas"),
        F.coalesce("n_changed", F.lit(0)).cast("int").alias("n_changed"))


def deletion_keys(word: Column, max_edits: int = 2) -> Column:
    """All strings obtained by deleting up to ``max_edits`` characters (the word itself included)."""
    one = F.transform(F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))),
                      lambda i: F.concat(F.substring(word, F.lit(1), i - 1),
                                         F.substring(word, i + 1, F.lit(1 << 20))))
    keys = F.array_union(F.array(word), F.when(F.length(word) > 0, one).otherwise(F.array()))
    if max_edits >= 2:
        two = F.flatten(F.transform(one, lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
            lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.lit(1 << 20))))))
        keys = F.array_union(keys, F.when(F.length(word) > 1, two).otherwise(F.array()))
    return keys


def spell_correct(tokens: DataFrame, vocab: DataFrame, max_edits: int = 2) -> DataFrame:
    """Nearest vocabulary word (Levenshtein <= max_edits) for each unknown token.

    ``tokens``: (token, token_count); ``vocab``: (word, freq). Candidates are
    pairs sharing a deletion key (every pair within two edits shares one),
    so no token is compared with the whole vocabulary; candidates are then
    verified with the exact Levenshtein distance.
    """
    unknown = tokens.join(vocab.select(F.col("word").alias("token")), "token", "left_anti")
    tk = unknown.select("token", F.explode(deletion_keys(F.col("token"), max_edits)).alias("_k"))
    vk = vocab.select("word", "freq", F.explode(deletion_keys(F.col("word"), max_edits)).alias("_k"))
    cand = tk.join(vk, "_k").select("token", "word", "freq").distinct() \
        .withColumn("distance", F.levenshtein("token", "word")) \
        .where((F.col("distance") >= 1) & (F.col("distance") <= max_edits))
    best = cand.groupBy("token").agg(F.min_by(F.struct("word", "distance"), F.struct(
        "distance", (-F.col("freq")).alias("_nf"), F.col("word").alias("_w"))).alias("_b"))
    return unknown.join(best, "token", "left").select(
        "token", F.col("_b.word").alias("correction"), F.col("_b.distance").cast("int").alias("distance"),
        F.col("token_count").cast("long").alias("token_count"))


def label_conflicts(posts: DataFrame, id_col: str = "id", text_col: str = "text",
                    label_col: str = "target") -> DataFrame:
    """Texts seen with both labels: counts, the majority label (0 on ties) and the ids."""
    g = posts.where(F.col(label_col).isNotNull()).groupBy(text_col).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(label_col).alias("n_pos"),
        F.min(label_col).alias("_lo"), F.max(label_col).alias("_hi"),
        F.array_sort(F.collect_list(id_col)).alias("ids"))
    return g.where(F.col("_lo") != F.col("_hi")).select(
        F.col(text_col).alias("text"), "n_rows", F.col("n_pos").cast("long").alias("n_pos"),
        F.when(F.col("n_pos") * 2 > F.col("n_rows"), 1).otherwise(0).cast("int").alias("corrected"), "ids")
