"""The word-weight scoring rules as DuckDB SQL, for comparing queries with SQL.

``class_ctes(source, keys)`` returns common table expressions that score the
``text`` column of relation ``source`` (unique on ``keys``) and end in a
relation ``<source>_cls(keys..., cls)`` with the class of every row.  The
statements use only the raw tables as views (``feed_posts``, ``word_weights``).
"""

from __future__ import annotations

#: Sentence and token patterns in RE2 syntax (\s spelled out as space, \t, \n, \x0B, \f, \r).
SENTENCE_RE = r"[^.!?\t\n\x0B\f\r ][^.!?]*[.!?]*"
TOKEN_RE = r"[\p{L}\p{N}]+"
TRAILING_SPACE_CHARS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def class_ctes(source: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    ks = ", ".join(f"s.{c}" for c in keys)
    on = " AND ".join(f"t.{c} = s.{c}" for c in keys)
    return f"""
{source}_split AS (
  SELECT {k}, list_transform(regexp_extract_all(coalesce(text, ''), '{SENTENCE_RE}'),
                            lambda x: rtrim(x, {TRAILING_SPACE_CHARS})) AS sents
  FROM {source}
),
{source}_sent AS (
  SELECT {k}, i - 1 AS sentence_idx, sents[i] AS sentence
  FROM (SELECT {k}, sents, generate_subscripts(sents, 1) AS i FROM {source}_split)
),
{source}_tok AS (
  SELECT {k}, sentence_idx, unnest(regexp_extract_all(lower(sentence), '{TOKEN_RE}')) AS token
  FROM {source}_sent
),
{source}_score AS (
  SELECT {ks}, s.sentence_idx,
         length(s.sentence) + length(regexp_replace(s.sentence, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS len,
         coalesce(sum(w.weight), 0) AS score
  FROM {source}_sent s
  LEFT JOIN {source}_tok t ON {on} AND t.sentence_idx = s.sentence_idx
  LEFT JOIN word_weights w ON w.word = t.token
  GROUP BY {ks}, s.sentence_idx, s.sentence
),
{source}_best AS (
  SELECT {k}, arg_max(CASE WHEN score <= -4 THEN 0 WHEN score <= -1 THEN 1 WHEN score = 0 THEN 2
                           WHEN score <= 3 THEN 3 ELSE 4 END, len * 1000000 - sentence_idx) AS cls
  FROM {source}_score GROUP BY {k}
),
{source}_cls AS (
  SELECT {", ".join(f"a.{c}" for c in keys)}, coalesce(b.cls, 0)::INTEGER AS cls
  FROM {source} a LEFT JOIN {source}_best b USING ({k})
)"""


def label_sql(cls: str) -> str:
    return (
        f"CASE {cls} WHEN 1 THEN 'negative' WHEN 2 THEN 'neutral' WHEN 3 THEN 'positive' "
        "ELSE 'UNKNOWN_SENTIMENT' END"
    )


#: Distinct posts with their class: relation ``scored(post_id, user_id, created_at, lang, reply_to_post_id, cls)``.
SCORED_POSTS_CTES = (
    "posts AS (SELECT DISTINCT post_id, user_id, created_at, lang, reply_to_post_id, text FROM feed_posts),"
    + class_ctes("posts", ["post_id"])
    + """,
scored AS (SELECT p.post_id, p.user_id, p.created_at, p.lang, p.reply_to_post_id, c.cls
           FROM posts p JOIN posts_cls c USING (post_id))"""
)


#: Distinct posts with every column.
DISTINCT_POSTS_CTE = "posts AS (SELECT DISTINCT post_id, created_at, received_at, user_id, user_name, lang, reply_to_post_id, text FROM feed_posts)"

#: Words split at U+0020 with trailing empty pieces dropped: ``words(post_id, pos, word)``.
WORDS_CTE = """word_lists AS (
  SELECT post_id, CASE WHEN text IS NULL THEN []::VARCHAR[]
                       WHEN text = '' THEN ['']
                       WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(text, ' '), ' ') END AS ws
  FROM posts
),
words AS (
  SELECT post_id, (i - 1)::INTEGER AS pos, ws[i] AS word
  FROM (SELECT post_id, ws, generate_subscripts(ws, 1) AS i FROM word_lists)
)"""

#: Sentences and tokens of the distinct posts with their positions:
#: ``sentences(post_id, sentence_idx, sentence, utf16_length)`` and
#: ``tokens(post_id, sentence_idx, token_idx, token)``.
SENTENCES_TOKENS_CTES = f"""sentence_lists AS (
  SELECT post_id, list_transform(regexp_extract_all(coalesce(text, ''), '{SENTENCE_RE}'),
                                 lambda x: rtrim(x, {TRAILING_SPACE_CHARS})) AS ss
  FROM posts
),
sentences AS (
  SELECT post_id, (i - 1)::INTEGER AS sentence_idx, ss[i] AS sentence,
         (length(ss[i]) + length(regexp_replace(ss[i], '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))::INTEGER AS utf16_length
  FROM (SELECT post_id, ss, generate_subscripts(ss, 1) AS i FROM sentence_lists)
),
token_lists AS (
  SELECT post_id, sentence_idx, regexp_extract_all(lower(sentence), '{TOKEN_RE}') AS ts FROM sentences
),
tokens AS (
  SELECT post_id, sentence_idx, (i - 1)::INTEGER AS token_idx, ts[i] AS token
  FROM (SELECT post_id, sentence_idx, ts, generate_subscripts(ts, 1) AS i FROM token_lists)
)"""

#: Hashtag occurrences with tag keys and labels: ``tag_rows(post_id, pos, tweet, tag, label)``;
#: needs ``posts`` and ``words``.
TAG_ROWS_CTES = (
    "tags AS (SELECT post_id, pos, word AS tweet, substr(word, 2) AS text FROM words WHERE starts_with(word, '#')),"
    + class_ctes("tags", ["post_id", "pos"])
    + f""",
tag_rows AS (
  SELECT t.post_id, t.pos, t.tweet,
         regexp_replace(ltrim(lower(t.tweet), '#'), '[^\\p{{L}}\\p{{N}}_]+$', '') AS tag,
         {label_sql('c.cls')} AS label
  FROM tags t JOIN tags_cls c USING (post_id, pos)
)"""
)

#: Normalized active terms and distinct (post, term) matches: ``terms(term)``, ``term_hits(post_id, term)``.
TERM_HITS_CTES = r"""terms AS (
  SELECT DISTINCT lower(trim(term)) AS term FROM tracked_terms
  WHERE active AND regexp_full_match(lower(trim(term)), '#?[\p{L}\p{N}_]+')
),
term_hits AS (
  SELECT DISTINCT p.post_id, t.term
  FROM (SELECT post_id, unnest(regexp_extract_all(lower(text), '#?[\p{L}\p{N}_]+')) AS tok FROM posts WHERE text IS NOT NULL) p
  JOIN terms t ON t.term = p.tok
)"""
