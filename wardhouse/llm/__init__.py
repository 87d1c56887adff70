"""Prepare a text corpus for language model training: extract, filter, deduplicate, mix, pack and shard.

Every operator takes a DataFrame with `doc_id` and `text` and reads only the columns it specifies,
so extra columns never cause name collisions. Null text is treated as empty, a null `doc_id` is passed
through, duplicate input rows count as separate rows, and empty input produces empty output. Texts of any
length are processed without truncation, using memory proportional to the individual text.
`wardhouse.llm.jobs` applies the operators to a folder of tables.
"""
