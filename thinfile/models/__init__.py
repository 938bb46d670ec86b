"""Segmentation and default-risk models: trained with MLlib, stored as tree tables, scored and explained on executors."""
