"""Query plan utilities that keep jobs balanced and fault-tolerant on a large cluster."""
