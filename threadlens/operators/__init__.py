"""DataFrame operators: flagging, reply edges, dedup, selection, graph, sentiment, reports."""
