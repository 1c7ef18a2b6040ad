"""Link analysis algorithms: PageRank variants and HITS (hubs and authorities)."""
