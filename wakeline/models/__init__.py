"""Models for vessel tracks. Each is trained on the cluster, persisted, and reloaded for scoring."""
