SELECT code, indicators, label FROM code_labels
