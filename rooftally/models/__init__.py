"""Models trained on the mart to impute missing register values and detect anomalies."""
