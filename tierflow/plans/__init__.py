"""The retail chain pipeline: entity definitions, reports and the end-to-end refresh of all layers."""
