"""Models trained on lake data. Each is fitted, persisted and then loaded for inference."""
