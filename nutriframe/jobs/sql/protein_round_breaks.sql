SELECT edge_index, edge FROM protein_edges
