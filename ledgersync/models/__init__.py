"""Models fitted on sales history: entity resolution, risk, demand, segmentation and preferences."""
