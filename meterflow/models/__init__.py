"""Energy forecasting, power forecasting and anomaly detection models.

============================  ====================  ================
Prediction target             Scoring, persistence  Training
============================  ====================  ================
kWh over the next 30 days     ``energy``            ``boosting``
power of the next reading     ``power``             ``lstm``
anomaly flag for a reading    ``anomaly``           ``isolation``
============================  ====================  ================

Each model can be trained once for the whole fleet or separately for each meter.
"""
