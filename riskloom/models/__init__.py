"""Three classifier families trained with MLlib on preprocessed features."""
