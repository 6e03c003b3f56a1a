SELECT additional.*, leader FROM additional JOIN leaders ON lower(manager) = leader
