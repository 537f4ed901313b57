"""The co-star graph: two performers share an edge if they act in the same title.

The full edge list is never materialized, as it grows quadratically with cast size. Every algorithm works
on *appearances*, the distinct ``(nconst, tconst)`` pairs, and traverses this bipartite graph from performers
to titles and back. An edge's weight is the number of titles that its two performers share.
"""
