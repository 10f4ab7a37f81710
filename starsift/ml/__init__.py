"""Feature engineering, training, tuning and scoring for the rating classifier (four stars or more).

Data stays on the cluster and MLlib does the fitting. Only model state is held in Python: one value
per feature, and the category values used in feature names.
"""
