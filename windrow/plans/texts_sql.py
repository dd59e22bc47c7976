"""DuckDB SQL equivalents of the queries in ``texts``."""


def _words(text_expr: str) -> str:
    return rf"regexp_extract_all({text_expr}, '[^ \t\n\r\f]+')"


_UNIQUE_WORDS = f"""len(list_distinct({_words("text")})) AS unique_words,
       len(list_distinct({_words("lower(text)")})) AS unique_words_nocase"""

_FILES = r"""files AS (
    SELECT *, regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', '') AS text
    FROM text_files WHERE file_bytes IS NOT NULL)"""

COUNT_WORDS = f"SELECT doc_id, len({_words('text')}) AS words FROM documents"

COUNT_WORDS_CUSTOM = """
SELECT doc_id, len(regexp_extract_all(text, '[^,;]+')) AS words FROM documents"""

COUNT_UNIQUE_WORDS = f"SELECT doc_id, {_UNIQUE_WORDS} FROM documents"

VOCABULARY_BY_SOURCE = f"""
WITH tokens AS (SELECT doc_id, unnest({_words("text")}) AS word FROM documents)
SELECT source, count(DISTINCT doc_id) AS docs, count(word) AS words,
       count(DISTINCT word) AS unique_words, count(DISTINCT lower(word)) AS unique_words_nocase
FROM documents LEFT JOIN tokens USING (doc_id) GROUP BY ALL"""

TOP_WORDS_PER_SOURCE = f"""
WITH tokens AS (SELECT source, lower(unnest({_words("text")})) AS word FROM documents),
counts AS (SELECT source, word, count(*) AS occurrences FROM tokens GROUP BY ALL)
SELECT source, row_number() OVER (PARTITION BY source ORDER BY occurrences DESC, word) AS rank,
       word, occurrences
FROM counts QUALIFY rank <= 100"""

READ_TEXTS = f"""
WITH {_FILES}
SELECT file_id, octet_length(file_bytes) AS n_bytes, text, length(text) AS n_chars FROM files"""

FILE_WORD_COUNTS = f"""
WITH {_FILES}
SELECT file_id, len({_words("text")}) AS words, {_UNIQUE_WORDS} FROM files"""

WORD_FREQUENCIES_STREAM = f"""
WITH {_FILES}, tokens AS (SELECT file_id, lower(unnest({_words("text")})) AS word FROM files)
SELECT word, count(*) AS occurrences, count(DISTINCT file_id) AS files FROM tokens GROUP BY ALL"""
