-- Once the stream has caught up, it agrees with the batch analysis.
{{plans/overview/eviction_probability}}
