"""Text quality scoring and filtering."""
