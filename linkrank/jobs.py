"""Catalog of the complete jobs by name, for the command line and for tests.

Every job is a function ``(spark, data_dir, **params) -> DataFrame``.
"""

from __future__ import annotations

from linkrank.plans import (
    compat_jobs,
    dump_jobs,
    graph_queries,
    group_queries,
    rank_queries,
    rank_updates,
    revision_queries,
    saved_graph_jobs,
    stream_jobs,
    table_jobs,
    text_queries,
)

JOBS = {
    # ranking
    "pagerank_as_of": rank_queries.pagerank_as_of,
    "pagerank_at_reference_cutoffs": rank_queries.pagerank_at_reference_cutoffs,
    "rank_change_between_dates": rank_queries.rank_change_between_dates,
    "dangling_pages": rank_queries.dangling_pages,
    "top_ranked_pages": rank_queries.top_ranked_pages,
    "rank_history": rank_queries.rank_history,
    "rank_mass_by_round": rank_queries.rank_mass_by_round,
    "pagerank_until_converged": rank_queries.pagerank_until_converged,
    "approx_rank_percentiles": rank_queries.approx_rank_percentiles,
    "yearly_ranks": rank_queries.yearly_ranks,
    "rank_update": rank_updates.rank_update,
    "article_ranks": rank_queries.article_ranks,
    # the graph at a cutoff
    "link_snapshot": graph_queries.link_snapshot,
    "snapshot_edges": graph_queries.snapshot_edges,
    "out_degree": graph_queries.out_degree,
    "in_degree": graph_queries.in_degree,
    "snapshot_vertices": graph_queries.snapshot_vertices,
    "red_links": graph_queries.red_links,
    "orphan_pages": graph_queries.orphan_pages,
    "most_linked_titles": graph_queries.most_linked_titles,
    "case_only_link_misses": graph_queries.case_only_link_misses,
    "snapshot_stats": graph_queries.snapshot_stats,
    "snapshot_growth_by_year": graph_queries.snapshot_growth_by_year,
    "snapshot_edge_diff": graph_queries.snapshot_edge_diff,
    "click_distances": graph_queries.click_distances,
    "related_pages": graph_queries.related_pages,
    "misspelt_links": graph_queries.misspelt_links,
    "round_trip_pages": graph_queries.round_trip_pages,
    "link_communities": graph_queries.link_communities,
    # revision history
    "revisions_as_of": revision_queries.revisions_as_of,
    "latest_revision_as_of": revision_queries.latest_revision_as_of,
    "invalid_timestamp_revisions": revision_queries.invalid_timestamp_revisions,
    "late_revisions": revision_queries.late_revisions,
    "revision_links": revision_queries.revision_links,
    "title_history": revision_queries.title_history,
    "revisions_per_article": revision_queries.revisions_per_article,
    "editor_activity": revision_queries.editor_activity,
    "yearly_revision_counts": revision_queries.yearly_revision_counts,
    "shared_titles": revision_queries.shared_titles,
    "link_history": revision_queries.link_history,
    "reverted_edits": revision_queries.reverted_edits,
    "editor_retention": revision_queries.editor_retention,
    "editors_in_any_period": revision_queries.editors_in_any_period,
    # saved graphs and state
    "parse_adjacency_lines": saved_graph_jobs.parse_adjacency_lines,
    "export_adjacency_lines": saved_graph_jobs.export_adjacency_lines,
    "link_snapshot_job": saved_graph_jobs.link_snapshot_job,
    "pagerank_from_adjacency": saved_graph_jobs.pagerank_from_adjacency,
    "parse_rank_state_lines": saved_graph_jobs.parse_rank_state_lines,
    "rank_contributions": saved_graph_jobs.rank_contributions,
    "pagerank_one_round": saved_graph_jobs.pagerank_one_round,
    "resume_pagerank": saved_graph_jobs.resume_pagerank,
    "ranks_text_output": saved_graph_jobs.ranks_text_output,
    "export_rank_state": saved_graph_jobs.export_rank_state,
    # dump text
    "parse_dump_records": dump_jobs.parse_dump_records,
    "dump_record_rejects": dump_jobs.dump_record_rejects,
    "dump_ingest": dump_jobs.dump_ingest,
    "dump_tag_histogram": dump_jobs.dump_tag_histogram,
    "dump_record_stats": dump_jobs.dump_record_stats,
    "pagerank_as_of_from_dump": dump_jobs.pagerank_as_of_from_dump,
    "reference_compatible_ranks": compat_jobs.reference_compatible_ranks,
    "parse_tagged_records": dump_jobs.parse_tagged_records,
    "line_keys": dump_jobs.line_keys,
    "tagged_record_stats": dump_jobs.tagged_record_stats,
    "line_key_count_job": dump_jobs.line_key_count_job,
    "record_files_load": dump_jobs.record_files_load,
    # link groups
    "degree_seed": group_queries.degree_seed,
    "link_groups": group_queries.link_groups,
    "pages_by_group": group_queries.pages_by_group,
    "group_summary": group_queries.group_summary,
    "grouped_pages_job": group_queries.grouped_pages_job,
    "group_rank_totals": group_queries.group_rank_totals,
    "group_rank_totals_over_time": group_queries.group_rank_totals_over_time,
    # words
    "word_count_job": text_queries.word_count_job,
    "word_count_per_page": text_queries.word_count_per_page,
    "top_words_per_page": text_queries.top_words_per_page,
    "word_count_sharded_job": text_queries.word_count_sharded_job,
    "alpha_bucket_word_counts": text_queries.alpha_bucket_word_counts,
    "word_count_ignore_case": text_queries.word_count_ignore_case,
    "word_count_with_patterns": text_queries.word_count_with_patterns,
    "lines_without_patterns": text_queries.lines_without_patterns,
    "word_count_filtered_job": text_queries.word_count_filtered_job,
    "tokens": text_queries.tokens_query,
    "total_words": text_queries.total_words,
    "running_word_total": text_queries.running_word_total,
    "top_words": text_queries.top_words,
    "approx_distinct_words": text_queries.approx_distinct_words,
    "approx_top_words": text_queries.approx_top_words,
    "ranked_search_index": text_queries.ranked_search_index,
    # kept-current tables
    "revisions_upsert": table_jobs.revisions_upsert,
    "incremental_snapshot_merge": table_jobs.incremental_snapshot_merge,
    "snapshot_upsert_stream": stream_jobs.snapshot_upsert_stream,
    "daily_edit_counts_stream": stream_jobs.daily_edit_counts_stream,
    "word_count_stream": stream_jobs.word_count_stream,
    "live_pagerank_stream": stream_jobs.live_pagerank_stream,
    "edit_bursts_stream": stream_jobs.edit_bursts_stream,
}
