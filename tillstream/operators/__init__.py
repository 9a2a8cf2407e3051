"""DataFrame transformations: feed decoders and skew-safe building blocks for the reports."""
