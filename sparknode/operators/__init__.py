"""DataFrame operators over node, edge, feature, label and metric tables."""
