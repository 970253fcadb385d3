"""Reports on the topic, the dead letters, the lake and the running service."""
