SELECT eval_id AS ids FROM evaluation WHERE application_id IN {{eligible_applications}}
