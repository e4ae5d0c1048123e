SELECT count(*) AS total_clients FROM prediction_docs
