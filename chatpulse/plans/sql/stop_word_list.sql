-- stop_word_list: reference result in DuckDB SQL over the stored tables.
SELECT DISTINCT word FROM stop_words
